"""Quality rules: fixed limits, then robust outliers by minimum covariance determinant."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.corpus import fixed, stored, words

#: Statistics of a text and the least standard deviation each is given, so that
#: a source whose texts are all alike doesn't reject ordinary texts.
FEATURES = {"f_length": 0.15, "f_symbols": 0.5, "f_marks": 0.4, "f_capitals": 0.5}
#: Share of each group's documents that the estimates rest on.
CORE = 0.75
#: Chi-square (4 degrees of freedom) value that one clean document in ten million exceeds.
CUTOFF = 38.2
#: Makes the core's covariance consistent with that of normal data (4 statistics, core 0.75).
CONSISTENCY = 1.486


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0)))
    windows = F.transform(
        starts, lambda w, i: F.struct(F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i"))
    )

    def covered(rows: Column) -> Column:
        twice = F.filter(rows, lambda x, j: (x["h"] == F.get(rows, j - 1)["h"]) | (x["h"] == F.get(rows, j + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return F.get(F.transform(F.array(F.sort_array(windows)), covered), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and transformed statistics of every text; all are 0 for null or empty ones."""
    df = fixed(docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("body")), tokens=words(F.col("body")))
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = fixed(
        df,
        n_words=F.size("tokens").cast("long"),
        word_chars=F.length(F.array_join("tokens", "")).cast("long"),
        n_symbols=F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long"),
        n_dup_lines=F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long"),
        n_repeat_words=_repeated_words(F.col("tokens")).cast("long"),
        n_marks=F.regexp_count("body", F.lit(r"[!-/:-@\[-`{-~]")),
        n_capitals=F.regexp_count("body", F.lit(r"\p{Lu}")),
    )
    per_word = lambda n: F.log1p(100 * F.col(n) / F.greatest("n_words", F.lit(1)))
    return df.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("f_length"),
        per_word("n_symbols").alias("f_symbols"), per_word("n_marks").alias("f_marks"), per_word("n_capitals").alias("f_capitals"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    )


def _precision(estimates: DataFrame, names: list[str]) -> DataFrame:
    """Invert the covariances ``c_i_j`` of each group in place (Gauss-Jordan)."""
    span = range(len(names))
    for k in span:
        pivot, entries = F.col(f"c_{k}_{k}"), []
        for i in span:
            for j in span:
                c = F.col(f"c_{i}_{j}")
                if i == k:
                    c = 1 / pivot if j == k else c / pivot
                elif j == k:
                    c = -c / pivot
                else:
                    c = c - F.col(f"c_{i}_{k}") * F.col(f"c_{k}_{j}") / pivot
                entries.append(c.alias(f"c_{i}_{j}"))
        estimates = estimates.select("group", *[f"m_{i}" for i in span], *entries)
    return estimates


def _distance(size: int) -> Column:
    gap = [F.col(name) - F.col(f"m_{i}") for i, name in enumerate(FEATURES)]
    return sum((gap[i] * gap[j] * F.col(f"c_{i}_{j}") for i in range(size) for j in range(size)), F.lit(0.0))


def robust_estimates(stats: DataFrame, steps: int = 4) -> DataFrame:
    """Centre ``m_i``, covariance ``c_i_j`` and rows ``n`` of each ``group``'s densest core.

    Starts from medians and quartile ranges. Each concentration step takes the
    ``CORE`` share of documents nearest to the last estimate and estimates
    anew, which never raises the covariance determinant.
    """
    names, floors = list(FEATURES), list(FEATURES.values())
    span = range(len(names))
    quartiles = stats.groupBy("group").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in names])
    estimates = quartiles.select(
        "group", *[F.col(n)[1].alias(f"m_{i}") for i, n in enumerate(names)],
        *[(F.pow((F.col(names[i])[2] - F.col(names[i])[0]) / 1.349, 2) + floors[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
          for i in span for j in span],
    )
    for _ in range(steps):
        near = stats.join(stored(_precision(estimates, names), "estimates"), "group").withColumn("d", _distance(len(names)))
        limits = stored(near.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("limit")), "limits")
        core = near.select("group", "d", *names).join(limits, "group").where("d <= limit")
        estimates = core.groupBy("group").agg(
            F.count("*").alias("n"),
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[(CONSISTENCY * F.covar_pop(names[i], names[j]) + (floors[i] ** 2 if i == j else 0)).alias(f"c_{i}_{j}")
              for i in span for j in span],
        )
    return stored(estimates, "estimates")


def blended_estimates(estimates: DataFrame, parents: DataFrame, prior_rows: int) -> DataFrame:
    """Each group's estimate, mixed with its parent's (``parents``: ``group, parent``).

    The parent weighs as much as ``prior_rows`` rows, so a small group leans on
    it and a large one stands by itself, without a jump at any size. The
    result is the centre and covariance of the mixed population; the distance
    between the two centres widens it, so a small group of its own style isn't
    far from itself.
    """
    span = range(len(FEATURES))
    values = [f"m_{i}" for i in span] + [f"c_{i}_{j}" for i in span for j in span]
    above = estimates.select(F.col("group").alias("parent"), *[F.col(v).alias(f"p{v}") for v in values])
    pairs = estimates.join(parents, "group").join(above, "parent").withColumn("w", F.col("n") / (F.col("n") + prior_rows))
    mix = lambda v: F.col("w") * F.col(v) + (1 - F.col("w")) * F.col(f"p{v}")
    gap = lambda i: F.col(f"m_{i}") - F.col(f"pm_{i}")
    return pairs.select(
        "group", *[mix(f"m_{i}").alias(f"m_{i}") for i in span],
        *[(mix(f"c_{i}_{j}") + F.col("w") * (1 - F.col("w")) * gap(i) * gap(j)).alias(f"c_{i}_{j}") for i in span for j in span])


def quality_verdicts(docs: DataFrame, prior_rows: int = 200) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang, source; nulls allowed).

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. ``kept`` is false for those and for outliers of their
    language and source. A source's estimates are mixed with those of its
    whole language, which weigh as much as ``prior_rows`` documents. Null
    languages and sources are groups of their own. Repeated rows are judged
    and returned one by one.
    """
    language = F.to_json(F.struct("lang"))
    source = F.to_json(F.struct("lang", F.struct("source").alias("of")))
    stats = stored(text_statistics(docs).withColumns({"group": source, "parent": language}), "statistics")
    sound = stats.where("not base_failed")
    estimates = robust_estimates(sound.select(F.explode(F.array("group", "parent")).alias("group"), *FEATURES))
    blended = blended_estimates(estimates, sound.select("group", "parent").distinct(), prior_rows)
    limits = stored(_precision(blended, list(FEATURES)), "limits")
    judged = stats.join(limits, "group", "left").withColumn("distance", F.sqrt(F.greatest(_distance(len(FEATURES)), F.lit(0.0))))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= math.sqrt(CUTOFF))).alias("kept"), "distance",
    )
