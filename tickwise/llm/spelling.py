"""Spelling variants: words one edit apart, grouped under the commonest spelling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.corpus import stored

#: Latin-1 letters, A-Z as a-z; every other character separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: runs of letters (A-Z, a-z and U+00C0 to U+00FF) in all texts, A-Z lower-cased.

    Null and empty texts have none. Each batch of texts is counted before it is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"].dropna():
                found.update(text.encode("latin-1", "replace").translate(LETTERS).split())
            kept = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= least_length]
            yield pd.DataFrame(kept, columns=["word", "n"])

    counts = docs.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class WordIndex:
    """FM-index of a list of distinct words, each between two delimiters.

    The suffixes of the delimited text are ranked; those that start with a
    pattern form an interval of ranks, and ``before`` tells how many suffixes up
    to a rank follow each letter, which extends a pattern to the left.
    Patterns are handled many at a time.
    """

    def __init__(self, words: list[str]):
        points = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        letters, text = np.unique(points, return_inverse=True)
        self.text, n = text.astype(np.int64), len(text)
        self.suffixes = self._sorted_suffixes(self.text, len(letters))
        follows = np.zeros((n + 1, len(letters)), np.int32)
        follows[np.arange(1, n + 1), self.text[self.suffixes - 1]] = 1
        self.before = np.cumsum(follows, axis=0, out=follows)
        self.first = np.concatenate([[0], np.cumsum(self.before[-1])]).astype(np.int64)
        marks = np.flatnonzero(self.text == 0)
        self.starts, self.ends = marks[:-1], marks[1:]

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, letters: int) -> np.ndarray:
        """Prefix doubling; the first round compares as many letters as fit into one number."""
        bits = max(1, int(letters).bit_length())
        reach, n = 62 // bits, len(text)
        padded, key = np.concatenate([text + 1, np.zeros(reach, np.int64)]), np.zeros(n, np.int64)
        for i in range(reach):
            key = (key << bits) | padded[i : n + i]
        while True:
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if rank[order[-1]] == n - 1:
                return order
            after = np.zeros(n, np.int64)
            after[: max(0, n - reach)] = rank[reach:] + 1
            key, reach = rank * (n + 1) + after, 2 * reach

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of each pattern with a letter put before it."""
        return self.first[letter] + self.before[low, letter], self.first[letter] + self.before[high, letter]

    def one_edit_apart(self, queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, word)``: words that one replaced or added letter makes of a query.

        The last ``exact`` letters of a query must match; the search then goes on
        to the left over the rest with one error. Each pair comes once.
        """
        size = self.ends[queries] - self.starts[queries] - 1
        low, high = (np.full(len(queries), x, np.int64) for x in (self.first[0], self.first[1]))
        live = np.arange(len(queries))
        none = np.empty(0, np.int64)
        wrong, found = (none, none, none), []
        for step in range(int(size.max(initial=-1)) + 1):
            letter = self.text[self.ends[queries] - 1 - step]  # after the last letter, the delimiter
            split = live[step >= exact[live]]
            at, other = np.nonzero(self.before[high[split], 1:] > self.before[low[split], 1:])
            at, other = split[at], other + 1
            new_low, new_high = self.extend(low[at], high[at], other)
            who, a, b = (np.concatenate(x) for x in zip(wrong, (at, new_low, new_high), strict=True))
            a, b = self.extend(a, b, letter[who])
            ended = (size[who] == step) & (a < b)
            found.append((who[ended], self.suffixes[a[ended]]))
            on = (size[who] > step) & (a < b)
            replaced = (size[at] > step) & (other != letter[at])
            wrong = tuple(np.concatenate(x) for x in (
                (who[on], at[replaced]), (a[on], new_low[replaced]), (b[on], new_high[replaced])))
            live = live[size[live] > step]
            low[live], high[live] = self.extend(low[live], high[live], letter[live])
        query, start = (np.concatenate(x) for x in zip(*found, (none, none), strict=True))
        pairs = np.unique(query * len(self.starts) + np.searchsorted(self.starts, start))
        return queries[pairs // len(self.starts)], pairs % len(self.starts)


def _link_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """How many near words each word of a shard has there, and the commonest of them."""
    rows = rows.sort_values(["word", "query"], ascending=[True, False]).drop_duplicates("word").reset_index(drop=True)
    index, n = WordIndex(rows["spelled"].tolist()), rows["n"].to_numpy()
    exact, apart = rows["exact"].to_numpy(np.int64), rows["apart"].to_numpy(np.int64)
    queries = np.flatnonzero(rows["query"])
    a, b = index.one_edit_apart(queries, exact[queries])
    same = apart[a] > 0  # the other direction finds pairs whose other half is equal too
    letter = lambda word, i: index.text.take(index.starts[word] + 1 + i, mode="clip")
    for i in range(int(apart.max(initial=0))):
        same &= (i >= apart[a]) | (letter(a, i) == letter(b, i))
    a, b = a[~same], b[~same]
    longer = index.ends[b] - index.starts[b] > index.ends[a] - index.starts[a]
    word, near = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    order = np.lexsort([near, -n[near], word])
    word, near = word[order], near[order]
    own, first, count = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    return pd.DataFrame({"word": rows["word"].to_numpy()[own], "n_near": count, "form": rows["word"].to_numpy()[best], "form_n": n[best]})


def near_words(words: DataFrame, shard_rows: int = 5_000) -> DataFrame:
    """``word, n_near, form, form_n``: for each word with a near one, how many there are and the commonest.

    ``words`` holds distinct words with their count ``n``. Of two words one
    letter apart, the shorter (or either) having m letters, the first m / 2 or
    the last m - m / 2 letters are equal. Words are dealt to shards by these
    halves, so near words meet without comparing all with all. Each shard is
    an index of about ``shard_rows`` words; half of the shards hold the words
    reversed, so that every search starts from an exact half and goes one way.
    """
    size = F.length("word")
    entries = []
    for reverse in (False, True):
        spelled = F.reverse("word") if reverse else F.col("word")
        for shorter in (size, size - 1):
            half = F.floor(shorter / 2)
            exact = half if reverse else shorter - half
            entries.append(F.struct(
                F.lit(reverse).alias("reverse"), shorter.alias("size"), spelled.alias("spelled"), exact.cast("int").alias("exact"),
                (shorter - half if reverse else F.lit(0)).cast("int").alias("apart"), (shorter == size).alias("query")))
    routed = words.select("word", "n", F.inline(F.array(*entries))).where("size > 0")
    shards = max(1, 4 * words.count() // shard_rows)
    half = F.when(F.col("exact") > 0, F.expr("right(spelled, exact)")).otherwise("")
    shard = F.pmod(F.xxhash64("reverse", "size", half), F.lit(shards))
    found = routed.withColumn("shard", shard).groupBy("reverse", "shard").applyInPandas(
        _link_shard, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct(-F.col("form_n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms lead from each word that has one. Every round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if step.where("moved").isEmpty():
            return step.drop("moved")
        links = step.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of distinct words with their count ``n``.

    Two words are near if one inserted, deleted or replaced code point makes
    one the other. A word's ``form`` is its commonest near word (of equally
    common ones, the first in code point order), if that is at least twice as
    common; ``root`` is where the forms lead in the end, the word itself if it
    has none. An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"), "words")
    near = near_words(words).select("word", "n_near", "form", "form_n")
    common = F.col("form_n") >= 2 * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n")), "forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
