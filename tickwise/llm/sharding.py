"""Sharding by a hierarchical weighted hash tree: region, rack, shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.corpus import numbered


def layout(shards: int, racks: int = 2, per_rack: int = 4) -> dict[int, dict[int, dict[int, float]]]:
    """Region -> rack -> shard -> weight for ``shards`` equal shards, filled in order."""
    tree: dict[int, dict[int, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(rack // racks, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def _draw(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the smallest exponential draw; a heavier child wins as much more often."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    scores = []
    for child, weight in weights.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(child), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        scores.append(F.struct((-F.log(uniform) / weight).alias("score"), F.lit(child).alias("child")))
    return F.array_min(F.array(*scores))["child"]


def shard_of(key: Column, tree: dict[int, dict[int, dict[int, float]]]) -> Column:
    """Descend the tree by weighted hash draws of ``key``.

    A changed weight moves keys only into or out of its subtrees, so a new
    shard that gets a region of its own takes keys only into itself.
    """
    weigh = lambda rack: sum(rack.values())
    region = _draw(key, "region", {r: sum(map(weigh, racks.values())) for r, racks in tree.items()})
    out = F.lit(None).cast("int")
    for r, racks in tree.items():
        rack, inner = _draw(key, "rack", {k: weigh(shards) for k, shards in racks.items()}), F.lit(None).cast("int")
        for k, shards in racks.items():
            inner = F.when(rack == k, _draw(key, "shard", shards)).otherwise(inner)
        out = F.when(region == r, inner).otherwise(out)
    return out


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard, gapless slot and size of every document; null texts count as empty.

    ``grown_shard`` is the shard with one more of them. Repeated ids share a
    shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), layout(shards)).alias("shard"), shard_of(F.col("doc_id"), layout(shards + 1)).alias("grown_shard"),
    )
    return numbered(placed, ["shard"], "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
