"""Near-duplicate groups: SimHash fingerprints linked through vantage-point shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import component_roots
from tickwise.llm.corpus import stored

BITS = 64
#: Shingle hashes whose bits are counted at once; bounds memory for very long texts.
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text as a signed 64-bit number.

    A-Z are lower-cased and words joined by single spaces into runs of
    ``shingle`` words, repeats included; a bit is set if it is set in over
    half of the runs' XXH64 values (seed 42). A shorter text is one run; a
    text without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    runs = [parts] if len(parts) < shingle else zip(*(parts[i:] for i in range(shingle)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(run), 42) for run in runs), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        octets = hashes[start : start + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes))
    return int.from_bytes(bits.tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` of every document; ``bits`` is the fingerprint as a long."""

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(text, shingle) for text in batch], dtype="int64")

    return docs.select("doc_id", prints("text").alias("bits"))


class VantageTree:
    """Splits fingerprints by their Hamming distance from vantage points.

    A node sends those within its radius inside, the others outside. The tree
    is fitted on a bounded sample; any fingerprint has one home leaf.
    """

    def __init__(self, sample: np.ndarray, leaves: int):
        self.nodes: list[tuple[np.uint64, int, int, int] | None] = []
        self._grow(sample, leaves)

    def _grow(self, points: np.ndarray, leaves: int) -> int:
        me = len(self.nodes)
        self.nodes.append(None)
        if leaves > 1 and len(points) > 1:
            vantage = points[0]
            far = np.bitwise_count(points ^ vantage)
            radius = int(np.median(far))
            inside = far <= radius
            if inside.all():
                radius, inside = radius - 1, far < radius
            if inside.any():
                self.nodes[me] = (
                    vantage, radius, self._grow(points[inside], leaves // 2), self._grow(points[~inside], leaves - leaves // 2)
                )
        return me

    def route(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(leaf, rows, at_home)``: the leaves that must see each point.

        By the triangle inequality a point can only have a partner across a
        boundary that is no further away than ``reach``; others are pruned.
        Of two partners on different sides the outer one visits the inner.
        """
        todo = [(0, np.arange(len(points)), np.ones(len(points), bool))]
        while todo:
            at, rows, home = todo.pop()
            if not len(rows):
                continue
            if self.nodes[at] is None:
                yield at, rows, home
                continue
            vantage, radius, inner, outer = self.nodes[at]
            far = np.bitwise_count(points[rows] ^ vantage).astype(int)
            to_inner = far <= radius + reach
            todo.append((inner, rows[to_inner], home[to_inner] & (far[to_inner] <= radius)))
            to_outer = np.where(home, far > radius, far > radius - reach)
            todo.append((outer, rows[to_outer], home[to_outer]))


def link_shard(bits: np.ndarray, home: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Link every fingerprint that a shard's own ones reach to its group's first.

    Groups are searched breadth-first over what has not been reached yet, so a
    dense group gives one link for each member, not one for each pair.
    """
    order = np.argsort(~home, kind="stable")
    rest, own = bits[order], int(home.sum())
    a, b = [], []
    while own > 0:
        first, rest, own = rest[0], rest[1:], own - 1
        todo = [first]
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= reach
            if near.any():
                hits = rest[near]
                own -= int(near[:own].sum()) if own else 0
                rest = rest[~near]
                todo.extend(hits)
                a.append(hits)
                b.append(np.full(len(hits), first))
    empty = np.empty(0, np.uint64)
    return np.concatenate(a or [empty]), np.concatenate(b or [empty])


def _crowded_links(crowded: DataFrame) -> DataFrame:
    """Links within crowded shards, for a reach of two bits or fewer.

    Two fingerprints at most two bits apart share a value at most one bit from
    either. At most 65 fingerprints meet at a value, whatever the shard holds.
    """
    flips = F.expr("concat(array(bits), transform(sequence(0, 63), b -> bits ^ shiftleft(1L, b)))")
    return (
        crowded.select("bits").distinct().select("bits", F.explode(flips).alias("middle"))
        .groupBy("middle").agg(F.min("bits").alias("b"), F.collect_list("bits").alias("all"))
        .where(F.size("all") > 1)
        .select(F.explode("all").alias("a"), "b")
        .where("a <> b")
    )


def fingerprint_links(
    prints: DataFrame, reach: int = 2, shard_rows: int = 4096, sample_rows: int = 65536, crowd_rows: int = 200_000
) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints at most ``reach`` bits apart.

    ``prints`` holds distinct fingerprints ``bits``. ``sample_rows`` of them
    (the first in hash order) fit the tree; all are routed and searched. A
    shard that more than ``crowd_rows`` fingerprints visit is searched through
    shared neighbours instead, in many tasks; that needs a reach of 2.
    """
    if reach != 2:
        raise ValueError("crowded shards are searched for a reach of exactly 2 bits")
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("bits")).limit(sample_rows).toPandas()["bits"].to_numpy(np.int64).view(np.uint64)
    tree = VantageTree(sample, min(max(1, total // shard_rows), max(1, sample_rows // 8)))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["bits"].to_numpy(np.int64).view(np.uint64)
            for leaf, rows, home in tree.route(points, reach):
                yield pd.DataFrame({"leaf": leaf, "bits": points[rows].view(np.int64), "home": home})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = link_shard(shard["bits"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(bool), reach)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = stored(prints.select("bits").mapInPandas(route, "leaf int, bits long, home boolean"), "shards")
    crowded = routed.groupBy("leaf").count().where(F.col("count") > crowd_rows)
    links = routed.join(crowded, "leaf", "left_anti").groupBy("leaf").applyInPandas(search, "a long, b long")
    return links.union(_crowded_links(routed.join(crowded, "leaf", "left_semi")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, reach: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``reach`` bits.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty). Returns
    ``doc_id, fingerprint, component_id``: the fingerprint as 16 hex digits
    and the smallest id in the group. Repeated rows stay and share a group.
    """
    marked = stored(with_fingerprints(docs, shingle), "fingerprints")
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(prints, reach)).withColumnRenamed("node", "bits")
    rooted = prints.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
