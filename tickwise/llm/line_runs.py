"""Line dedup: repeated runs of lines found by prefix doubling over line ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.corpus import fixed, parted_by_keys, stored

DOC = ["doc_id", "text_hash"]


def line_sequence(docs: DataFrame) -> DataFrame:
    """Every line with a word, numbered by ``place`` in document order over the whole corpus.

    Places have no gaps: each partition goes on where the one before ends.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "body"))
    lines = lines.where(F.col("body").rlike(r"[^\x20\x09-\x0D]")).select(
        *DOC, "line", F.unhex(F.md5("body")).alias("id"), F.size(F.array_remove(F.split("body", r"[\x20\x09-\x0D]+"), "")).alias("words"))
    order = [*DOC, "line"]
    lines = lines.distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row
    lines = stored(lines.select("*", at.bitwiseAND(F.lit((1 << 33) - 1)).alias("row"), F.shiftright(at, 33).alias("part")), "lines")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return lines.join(stored(starts, "line-starts"), "part").withColumn("place", F.col("start") + F.col("row")).drop("part", "start", "row")


def _name(rows: DataFrame, *key: str) -> DataFrame:
    """Name each repeated key by the first place where it occurs; drop the others.

    Keys that hold over a thousandth of the rows, so under a thousand keys, are
    named where their rows are; no task gets all rows of such a key.
    """
    often = rows.count() / 1000
    first = stored(rows.groupBy(*key).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"), "first-places")
    common, others = first.where(F.col("n") > often).drop("n"), first.where(F.col("n") <= often).drop("n")
    named = rows.join(F.broadcast(common), [*key], "left")
    rest = named.where("first is null").drop("first").join(others, [*key])
    return named.where("first is not null").select("place", F.col("first").alias("name")).union(rest.select("place", F.col("first").alias("name")))


def prefix_names(lines: DataFrame, most_lines: int) -> list[DataFrame]:
    """Names of the suffixes' first 1, 2, 4, ... lines, as far as they repeat.

    Suffixes of the line sequence with equal names form an interval of the
    suffix array whose common prefix has at least that length.
    """
    levels, length = [stored(_name(lines, "id"), "names")], 1
    while 2 * length <= most_lines:
        last = levels[-1]
        after = last.select((F.col("place") - length).alias("place"), F.col("name").alias("next"))
        levels.append(stored(_name(last.join(after, "place"), "name", "next"), "names"))
        length *= 2
    return levels


def _lines_needed(counts: Column, least: int) -> Column:
    """How many of the given lines it takes to reach ``least`` words; null if they don't."""
    start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("n"))
    step = lambda s, w: F.when(s["sum"] >= least, s).otherwise(F.struct((s["sum"] + w).alias("sum"), (s["n"] + 1).alias("n")))
    return F.aggregate(counts, start, step, lambda s: F.when(s["sum"] >= least, s["n"]))


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Later copies of line runs: ``doc_id, text_hash, first_line, last_line``.

    A run counts if it holds ``least_words`` words or more and occurs before,
    in the order of ids; a copy that overlaps the first one isn't counted. Lines without a word neither break nor start a run.
    Every such run is covered by its shortest windows of enough words from each
    line onwards and backwards; overlapping windows are joined to runs.
    """
    lines = line_sequence(docs)
    doc = Window.partitionBy(*DOC).orderBy("line")
    ahead, behind = doc.rowsBetween(0, least_words - 1), doc.rowsBetween(1 - least_words, 0)
    sized = fixed(
        lines.select(*DOC, "line", "place", F.collect_list("words").over(ahead).alias("on"), F.collect_list("words").over(behind).alias("back"),
                     F.collect_list("line").over(ahead).alias("on_lines"), F.collect_list("line").over(behind).alias("back_lines")),
        n_on=_lines_needed(F.col("on"), least_words), n_back=_lines_needed(F.reverse("back"), least_words))
    onward = sized.select(*DOC, "place", F.col("n_on").alias("n"), F.col("line").alias("first_line"), F.get("on_lines", F.col("n_on") - 1).alias("last_line"))
    backward = sized.select(*DOC, (F.col("place") - F.col("n_back") + 1).alias("place"), F.col("n_back").alias("n"),
                            F.get("back_lines", F.size("back_lines") - F.col("n_back")).alias("first_line"), F.col("line").alias("last_line"))
    windows = stored(onward.union(backward).where("n is not null").distinct(), "windows")
    later = None
    for level, names in enumerate(prefix_names(lines, least_words)):
        length = 1 << level
        own = windows.where((F.col("n") >= length) & (F.col("n") < 2 * length))
        tail = names.select(F.col("place").alias("tail_place"), F.col("name").alias("tail"))
        named = own.join(names, "place").join(tail, F.col("tail_place") == F.col("place") + F.col("n") - length)
        first = named.groupBy("n", "name", "tail").agg(F.min("place").alias("first"))
        found = named.join(first, ["n", "name", "tail"]).where("place >= first + n").select(*DOC, "first_line", "last_line")
        later = found if later is None else later.union(found)
    order = Window.partitionBy(*DOC).orderBy("first_line", "last_line")
    reach = F.max("last_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = later.withColumn("new", F.coalesce((F.col("first_line") > reach + 1).cast("int"), F.lit(1)))
    return (
        islands.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*DOC, "run").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).drop("run")
    )


def without_repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc_id, text, n_deleted_lines`` with later copies of line runs deleted.

    Null texts stay null. Rows that repeat both id and text are one document.
    """
    runs = repeated_runs(docs, least_words).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first_line", "last_line")).alias("runs"))
    runs = stored(runs.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "runs"), "runs")
    docs = docs.select("doc_id", "text")
    may, others = parted_by_keys(docs, F.xxhash64("doc_id"), runs.select(F.xxhash64("of")))
    texts = may.join(runs, (F.col("doc_id") == F.col("of")) & (F.xxhash64("text") == F.col("hash")), "left")
    outside = lambda _, i: ~F.exists("runs", lambda run: i.between(run["first_line"], run["last_line"]))
    kept = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), outside), "\n"))
    deleted = F.aggregate("runs", F.lit(0), lambda n, run: n + run["last_line"] - run["first_line"] + 1)
    return texts.select("doc_id", kept.alias("text"), F.coalesce(deleted, F.lit(0)).cast("long").alias("n_deleted_lines")).union(
        others.withColumn("n_deleted_lines", F.lit(0).cast("long")))
