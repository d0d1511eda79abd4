"""Chat formatting: repair turn roles at least cost, then render the turns."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.corpus import stored

ROLES = ("system", "user", "assistant")
#: States: nothing yet (0), or the role of the last turn (1 system, 2 user, 3 assistant).
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0


def _moves() -> dict[int, dict[tuple[int, int], tuple[float, str]]]:
    """For each observed role (0: unknown), the cheapest action between two states."""
    moves: dict[int, dict[tuple[int, int], tuple[float, str]]] = {}
    for seen in range(4):
        table: dict[tuple[int, int], tuple[float, str]] = {}
        for state in range(4):
            options = [(0.0, "", NEXT[state])] + [(INSERT, f"insert {ROLES[new - 1]}, ", NEXT[new]) for new in NEXT[state]]
            for cost, before, allowed in options:
                for to in allowed:
                    choice = (cost, before + "keep") if to == seen else (cost + RELABEL, before + "relabel")
                    table[state, to] = min(choice, table.get((state, to), choice))
            if state:
                choice = (MERGE, "merge") if state == seen else (MERGE + RELABEL, "merge")
                table[state, state] = min(choice, table.get((state, state), choice))
        moves[seen] = table
    return moves


MOVES = _moves()
COSTS = np.full((4, 4, 4), np.inf)
for _seen, _table in MOVES.items():
    for _pair, (_cost, _) in _table.items():
        COSTS[(_seen, *_pair)] = _cost


def block_costs(seen: np.ndarray) -> np.ndarray:
    """Least cost of a run of turns from each state to each state."""
    total = np.where(np.eye(4) > 0, 0.0, np.inf)
    for role in seen:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def best_path(steps: np.ndarray, start: int, end: int | None) -> list[int]:
    """States after each step of least total cost; ties take the smaller state."""
    cost, back = np.where(np.arange(4) == start, 0.0, np.inf), []
    for step in steps:
        options = cost[:, None] + step
        back.append(options.argmin(axis=0))
        cost = options.min(axis=0)
    at = int(cost.argmin()) if end is None else end
    path = []
    for before in reversed(back):
        path.append(at)
        at = int(before[at])
    return path[::-1]


def repair_roles(turns: DataFrame, parts: int | None = None, piece_rows: int = 250_000) -> DataFrame:
    """One row per turn of ``conv_id, turn, role, text`` with its repaired role and rendering.

    Legal conversations open with at most one system turn, then user and
    assistant alternate from user on. A turn is kept, merged into the one
    before, relabelled, or preceded by an empty turn. A conversation's
    ``rendered`` pieces in order of ``place`` are its chat text. Turns are
    ordered by number, role and text (null first); null texts are empty.

    Ordered turns are cut into ``parts`` ranges, by default of at most about
    ``piece_rows`` turns, so a conversation of any length spreads over tasks.
    Roles are repaired without the texts, which meet them afterwards. Only the first and last conversation of a piece
    can go on in another one: these are first reduced to their 4 x 4 costs
    between states, which fix the states at the piece's ends.
    """
    seen = sum((F.when(F.lower(F.trim("role")) == role, i + 1).otherwise(0) for i, role in enumerate(ROLES)), F.lit(0))
    order = ["conv_id", "turn", "role", "text", "row"]
    parts = parts or max(64, turns.count() // piece_rows + 1)
    rows = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "conv_id", "turn", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(seen, F.lit(0)).alias("seen"),
        F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("place"))
    rows = stored(rows, "turns")

    def reduce(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("place")
        conv = piece["conv_id"]
        edges = piece[(conv == conv.iloc[0]) | (conv == conv.iloc[-1]) | conv.isna()]
        out = [(conv, block["piece"].iloc[0], block_costs(block["seen"].to_numpy()).ravel().tolist())
               for conv, block in edges.groupby("conv_id", dropna=False, sort=False)]
        return pd.DataFrame(out, columns=["conv_id", "piece", "costs"])

    def join_pieces(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("piece")
        ends = best_path(np.stack([np.reshape(c, (4, 4)) for c in blocks["costs"]]), 0, None)
        return pd.DataFrame({"conv": blocks["conv_id"], "at": blocks["piece"], "start": [0, *ends[:-1]], "end": ends})

    def repair(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("place", ignore_index=True)
        seen, conv = piece["seen"].to_numpy(), piece["conv_id"].to_numpy()
        changes = (conv[1:] != conv[:-1]) & ~(pd.isna(conv[1:]) & pd.isna(conv[:-1]))
        cuts = [0, *(np.flatnonzero(changes) + 1), len(piece)]
        starts, ends = piece["start"].fillna(0).astype(int).tolist(), piece["end"].fillna(-1).astype(int).tolist()
        path, before = [], []
        for low, high in itertools.pairwise(cuts):
            states = best_path(COSTS[seen[low:high]], starts[low], None if ends[low] < 0 else ends[low])
            path += states
            before += [starts[low], *states[:-1]]
        actions = [MOVES[s][a, b][1] for s, a, b in zip(seen, before, path, strict=True)]
        return pd.DataFrame({"place": piece["place"], "role": [ROLES[s - 1] for s in path], "action": actions})

    blocks = rows.select("conv_id", "seen", "piece", "place").groupBy("piece").applyInPandas(reduce, "conv_id long, piece int, costs array<double>")
    ends = blocks.groupBy("conv_id").applyInPandas(join_pieces, "conv long, at int, start int, end int")
    ends = stored(ends, "piece-ends")
    narrow = rows.select("conv_id", "seen", "piece", "place")
    repaired = (
        narrow.join(ends, narrow["conv_id"].eqNullSafe(ends["conv"]) & (narrow["piece"] == ends["at"]), "left")
        .groupBy("piece").applyInPandas(repair, "place long, role string, action string")
    )
    added = F.regexp_extract("action", "insert ([a-z]+),", 1)
    opened = F.concat(F.when(added != "", F.concat(F.lit("<|"), added, F.lit("|>\n"))).otherwise(""), F.lit("<|"), "role", F.lit("|>"))
    rendered = F.concat(F.when(F.col("action") == "merge", "").otherwise(opened), F.lit("\n"), "text")
    return rows.join(repaired, "place").select("conv_id", "turn", "place", "role", "action", rendered.alias("rendered"))
