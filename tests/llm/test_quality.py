"""Quality rules: counts against plain Python, and outliers of large and small sources. All texts are made up."""

import random
import re

from pyspark.sql import functions as F

from tickwise.llm.quality import quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, distance string, n long"


def prose(rng, shortest=2, longest=9, n=80):
    return " ".join("".join(rng.choices("abcdeiounrst", k=rng.randint(shortest, longest))).capitalize() + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def test_counts_of_odd_texts(spark):
    rng = random.Random(3)
    texts = [None, "", "a\n\na\n a\nb", "# *x* $5 & <b> | 7%\n# *x* $5 & <b> | 7%", "é漢🙂 \x0bz y", prose(rng, n=20_000)]
    rows = [(i, t, None, None, "x", 1) for i, t in enumerate(texts) for _ in range(2)]  # every row twice
    got = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))


def test_outliers_go_and_small_sources_of_their_own_style_stay(spark):
    rng = random.Random(4)
    rows = [("en", "news", prose(rng)) for _ in range(400)] + [("en", "forum", prose(rng)) for _ in range(30)]
    rows += [("en", "patents", prose(rng, 12, 22)) for _ in range(20)]  # far longer words throughout
    junk = [" ".join("".join(rng.choices("#$%&|<>*{}", k=8)) for _ in range(80)) for _ in range(3)]
    rows += [("en", source, text) for source, text in zip(("news", "forum", "patents"), junk, strict=True)]
    docs = spark.createDataFrame([(i, t, lang, source, None, 0) for i, (lang, source, t) in enumerate(rows)], SCHEMA)
    rejected = {r["doc_id"] for r in quality_verdicts(docs).where("not kept").collect()}
    assert rejected == {450, 451, 452}


def test_verdicts_do_not_jump_when_a_source_grows(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 4, 12) if i < 200 else prose(rng), "en", "small" if i < 200 else "large", None, 0) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    distances = lambda df: {r["doc_id"]: r["distance"] for r in quality_verdicts(df).collect()}
    before, after = distances(docs.where(F.col("doc_id") != 0)), distances(docs)
    assert max(abs(before[i] - after[i]) for i in before) < 0.3
