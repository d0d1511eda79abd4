"""The dual-tree search against scores of all documents."""

import math
import random
import re
from collections import Counter

import pytest

from tickwise.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), term) for term in TERM.findall(text or "")]


def ranked(docs, items, k):
    tf = [(doc_id, Counter(tokens(text))) for doc_id, text in docs]
    sizes = [counts.total() for _, counts in tf]
    n_docs, length, df = sum(n > 0 for n in sizes), sum(sizes), Counter(t for _, counts in tf for t in counts)
    for item_id, text in set(items):
        scores = []
        for (doc_id, counts), n in zip(tf, sizes, strict=True):
            m = 50 + 50 * n * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(tokens(text)) if t in counts)
            if score:
                scores.append((-score, -1 if doc_id is None else doc_id, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("block_items", [256, 20])
def test_ranks_match_scores_of_all_documents(spark, block_items):
    """Made-up texts of few words, with copies, ties, a very long one and rows without id or text."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(80)] + ["É", "漢字", "The", "the"]
    text = lambda most: " ".join(rng.choices(words, k=rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(2500)] + [(5000 + i, "w5 w6-w7,W5") for i in range(90)]
    docs += [(1, "w5 w6"), (None, "w5 w6 w7"), (9000, None), (9001, ""), (9002, "w1 " * 20_000)]
    items = [(i, text(12)) for i in range(40)] + [(97, "w5 w6"), (97, "w5 w6"), (98, None), (99, "zzz")]
    tables = [spark.createDataFrame([(*row, 0) for row in rows], f"{name} long, text string, score int")
              for name, rows in (("doc_id", docs), ("item_id", items))]
    got = best_documents(*tables, block_items=block_items).collect()
    assert sorted(map(tuple, got), key=str) == sorted(ranked(docs, items, 50), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0
