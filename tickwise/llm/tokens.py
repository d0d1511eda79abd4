"""Token counts of a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
#: What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str | None = None) -> list[tuple[str, float]]:
    """Ordinary pieces and scores of a SentencePiece model (default: piece_bpe_32k.model in TOKENIZER_DIR)."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


class Counter:
    """Counts the pieces of the best-scored segmentation (Viterbi over Aho-Corasick matches).

    Of equal scores the longest last piece wins, as in unigram tokenizers. An
    unknown character counts its UTF-8 bytes. Where no piece holds a blank
    after another character, words are independent and their counts are kept.
    """

    def __init__(self, pieces: list[tuple[str, float]], most_words: int = 1 << 20):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.seen: dict[str, int] = {}
        self.most_words = most_words

    def viterbi(self, text: str) -> int:
        best, count = [0.0] + [None] * len(text), [0] * (len(text) + 1)
        ends: dict[int, list[tuple[int, float]]] = {}
        for at, match in self.automaton.iter(text):
            ends.setdefault(at + 1, []).append(match)
        for end in range(1, len(text) + 1):
            matches = sorted(ends.get(end, ()), reverse=True)
            if (char := text[end - 1]) not in self.single:
                matches.append((1, self.unknown))
            for length, score in matches:
                total = best[end - length] + score
                if best[end] is None or total > best[end]:
                    known = length > 1 or char in self.single
                    best[end], count[end] = total, count[end - length] + (1 if known else len(char.encode("utf-8", "replace")))
        return count[-1]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self.viterbi(text)
        total, blanks = 0, ""
        for word in text.split(SPACE)[1:]:
            blanks += SPACE
            if word:
                if (n := self.seen.get(blanks + word)) is None:
                    if len(self.seen) >= self.most_words:
                        self.seen.clear()
                    n = self.seen[blanks + word] = self.viterbi(blanks + word)
                total, blanks = total + n, ""
        return total + (self.viterbi(blanks) if blanks else 0)


def token_counts(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``(doc_id, n_tokens)`` of every document; null and empty texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(pieces)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [counter(text) for text in batch["text"]]})

    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {id_type}, n_tokens long")
