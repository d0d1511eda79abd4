"""Spelling variants against a comparison of all pairs."""

import random

import pytest

from tickwise.llm.spelling import near_words, spelling_variants, word_counts


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["abé", "aZ漢🙂"])
def test_variants_match_all_pairs(spark, letters):
    """Made-up words of few letters, so that most have many near ones and equal counts."""
    rng = random.Random(4)
    n = {"".join(rng.choices(letters, k=rng.randint(1, 7))): rng.randint(1, 9) for _ in range(500)}
    around = {word: [x for x in n if near(word, x)] for word in n}
    best = {word: min(around[word], key=lambda x: (-n[x], x)) for word in n if around[word]}
    form = {word: x for word, x in best.items() if n[x] >= 2 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {word: (form.get(word), root(word), n[word], len(around[word]), n.get(form.get(word))) for word in n}
    words = spark.createDataFrame(list(n.items()), "word string, n long")
    assert {r[0]: tuple(r[1:]) for r in spelling_variants(words).collect()} == want
    counts = {r["word"]: r["n_near"] for r in near_words(words, shard_rows=50).collect()}
    assert counts == {word: len(x) for word, x in around.items() if x}
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    texts = [None, "", "123 _", "Straße STRASSE's strasse", "straße漢straße", "ÉCOLE École " * 3, "école"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert dict(map(tuple, word_counts(docs, least_count=1).collect())) == {"straße": 3, "strasse": 2, "École": 6, "école": 1}
    assert dict(map(tuple, word_counts(docs).collect())) == {"straße": 3, "École": 6}
