"""Secret scans: rules looked up in a trigram index, then verified in the text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.corpus import fixed, stored
from tickwise.llm.trigrams import required_trigrams


class Rule(NamedTuple):
    """A kind of secret: ``group`` of a match must have ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)
BASE = 3


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Start, rule number and end of a rule's matches, in code points.

    The pieces between matches and the matches themselves alternate, so
    running lengths give their places.
    """
    pattern = rule.pattern
    if rule.group == 0 and rule.kind == "hex":
        pattern = f"[0-9a-f]{{{rule.least},}}"  # the same spans without listing every short run
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)) if rule.group else found
    steps = F.zip_with(
        F.zip_with(F.slice(F.split(text, pattern), 1, F.size(found)), found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit"))),
        checked, lambda step, value: F.struct(step["gap"].alias("gap"), step["hit"].alias("hit"), F.length(value).alias("n")))
    span = "struct<start:int,rule:int,end:int>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        hit = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), (start + step["hit"]).alias("end")))
        return F.struct((start + step["hit"]).alias("at"), F.when(step["n"] >= rule.least, F.concat(state["spans"], hit)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, empty, add)["spans"]).otherwise(F.array().cast(f"array<{span}>"))


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index ``(trigram, doc_id)`` of the given trigrams, ignoring case."""
    low = fixed(docs.select("doc_id", F.lower("text").alias("low")).where("text is not null"), held=F.array_compact(
        F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams])))
    return low.select("doc_id", F.explode("held").alias("trigram"))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Places of secrets in every text: ``kind:start:end``, ordered by start and rule.

    Each rule's mandatory trigrams are intersected in the index; only texts
    that hold them are searched for it. Rules without any search all texts.
    Null texts are empty. Texts that share an id, or have none, are searched
    for each other's candidate rules, which finds the same spans.
    """
    needs = [(number, option, trigram) for number, rule in enumerate(rules)
             for option, trigrams in enumerate(required_trigrams(rule.pattern)) for trigram in trigrams]
    query = docs.sparkSession.createDataFrame(needs, "rule int, option int, trigram string")
    wanted = query.groupBy("rule", "option").agg(F.count("*").alias("all"))
    candidates = (
        trigram_postings(docs, sorted({t for *_, t in needs})).distinct().join(F.broadcast(query), "trigram")
        .groupBy("doc_id", "rule", "option").agg(F.count("*").alias("n"))
        .join(F.broadcast(wanted), ["rule", "option"]).where("n = all")
        .groupBy("doc_id").agg(F.collect_set("rule").alias("candidates"))
    )
    candidates = stored(candidates.withColumnRenamed("doc_id", "of"), "candidates")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    indexed = {number for number, *_ in needs}
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    found = [F.when(F.array_contains("candidates", n), _spans(F.col("text"), n, rule)).otherwise(none) if n in indexed else _spans(F.col("text"), n, rule)
             for n, rule in enumerate(rules)]
    spans = fixed(texts, spans=F.sort_array(F.concat(*found)))
    names = F.array(*[F.lit(rule.kind) for rule in rules])
    shown = lambda some: F.array_join(F.transform(some, lambda x: F.concat_ws(":", F.get(names, x["rule"]), x["start"], x["end"])), ",")
    count = lambda n: F.size(F.filter("spans", lambda x: x["rule"] == n)).cast("long")
    return spans.select(
        "doc_id", *[count(n).alias(f"n_{rule.kind}") for n, rule in enumerate(rules[:BASE])],
        F.sha2(shown(F.filter("spans", lambda x: x["rule"] < BASE)), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))
