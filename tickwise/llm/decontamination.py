"""Find benchmark questions in documents, also with other numbers and names."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.corpus import stored

#: Units that become a placeholder after a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l gal s sec seconds min minutes h hours days weeks months years "
    "meters metres kilometers miles feet inches grams kilograms pounds ounces liters litres dollars euros cents percent % degrees".split()
)
NUMBER, NAME, UNIT = 1, 2, 3
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Added to the width where a hash of exact words starts, so that it differs from a template's.
EXACT = 1 << 32
EDGES = re.compile(r"^[^\w%]+|[^\w%]+$")
SENTENCE_END = re.compile(r"[.!?:]\W*$")


class Templates(dict):
    """Numbers words as they come up, and turns texts into template tokens."""

    def __init__(self, most_words: int = 1 << 20):
        super().__init__()
        self.most_words = most_words
        self.cores, self.hashes, self.flags = [], np.empty(1 << 12, np.uint64), np.empty(1 << 12, np.int8)

    def __missing__(self, raw: str) -> int:
        """Flags: 1 number, 2 capital, 4 unit, 8 ends a sentence, 16 no word."""
        n, letters = len(self), raw.isalpha()
        core = raw if letters else EDGES.sub("", raw)
        low = core.lower()
        if n == len(self.hashes):
            self.hashes, self.flags = np.resize(self.hashes, 2 * n), np.resize(self.flags, 2 * n)
        self.hashes[n] = xxhash.xxh64_intdigest(low)
        flags = 2 * core[:1].isupper() | 4 * (low in UNITS) | 16 * (not core)
        if not letters:
            flags |= any(map(str.isdigit, core)) | 8 * bool(SENTENCE_END.search(raw))
        self.flags[n] = flags
        self.cores.append(low)
        self[raw] = n
        return n

    def read(self, text: str | None) -> Text:
        """The words of a text. Names are capitalised words inside a sentence."""
        if len(self) >= self.most_words:
            self.clear()
            self.cores = []
        words = np.array(list(map(self.__getitem__, (text or "").split())), int)
        words = words[self.flags[words] < 16]
        flags = self.flags[words]
        number, after = (flags & 1) > 0, np.roll(flags, 1)
        after[:1] = 8
        kind = np.where(number, NUMBER, np.where((flags & 2 > 0) & (after & 8 == 0), NAME, 0))
        kind = np.where((kind == 0) & (flags & 4 > 0) & (after & 1 > 0), UNIT, kind)
        plain = self.hashes[words]
        return Text(words, self.cores, kind, plain, np.where(kind > 0, kind.astype(np.uint64), plain))


class Text(NamedTuple):
    """Numbers of a text's words, what they stand for, and the words' kinds, hashes and template tokens."""

    words: np.ndarray
    cores: list[str]
    kind: np.ndarray
    plain: np.ndarray
    tokens: np.ndarray

    def windows(self, width: int, inside: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and place of each run of ``width`` words, and where its slots begin.

        Runs with placeholders for half of their tokens or more say too little:
        they are hashed by their exact words and have no slots. What stands
        before a run can turn its first word into a name or unit; with
        ``inside`` such a run also appears with that word as it is, as at the
        start of a text.
        """
        n = len(self.words) - width + 1
        if n < 1:
            return np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int)
        places, total = np.arange(n), np.concatenate([[0], np.cumsum(self.kind > 0)])
        filled = total[width:] - total[:n]
        sums = np.full(n, width, np.uint64)
        for i in range(width):
            sums = sums * FACTOR + self.tokens[i : i + n]

        def rehash(at: np.ndarray, seed: int, rest: np.ndarray) -> np.ndarray:
            found = np.full(len(at), seed, np.uint64) * FACTOR + self.plain[at]
            for i in range(1, width):
                found = found * FACTOR + rest[at + i]
            return found

        exact = np.flatnonzero(2 * filled >= width)
        sums[exact] = rehash(exact, width + EXACT, self.plain)
        slots = places.copy()
        slots[exact] += width
        if inside:
            first = np.flatnonzero((self.kind[:n] > NUMBER) & (2 * (filled - 1) < width))
            sums = np.concatenate([sums, rehash(first, width, self.tokens)])
            places, slots = np.concatenate([places, first]), np.concatenate([slots, first + 1])
        return sums ^ sums >> np.uint64(31), places, slots

    def slots(self, begin: int, end: int, numbers: dict[str, int]) -> list[int]:
        """The slot values between two places, numbered as they come up."""
        return [numbers.setdefault(self.cores[self.words[j]], len(numbers)) for j in range(begin, end) if self.kind[j]]


def item_windows(benchmark: DataFrame, width: int, short: int) -> DataFrame:
    """``(window, item_id, place, slots, words, whole)`` of every item's windows.

    An item of fewer than ``short`` words also is one ``whole`` window. Only which
    slots are equal matters, so each slot value is given by a number.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                read = templates.read(text)
                size, numbers = len(read.words), {}
                for n in {width, size} if 0 < size < short else {width}:
                    for name, i, begin in zip(*read.windows(n, inside=False), strict=True):
                        rows.append((int(name.astype(np.int64)), item, int(i), read.slots(begin, i + n, numbers), n, n == size < short))
            yield pd.DataFrame(rows, columns=["window", "item_id", "place", "slots", "words", "whole"])

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    return items.mapInPandas(cut, "window long, item_id long, place int, slots array<int>, words int, whole boolean")


def stretches(docs: DataFrame, widths: list[int], longest: int, bits: int, only: np.ndarray) -> DataFrame:
    """``(doc_id, stretch, window, place, slots)`` of the windows that items may share.

    Windows have each of the ``widths``. ``only`` is a bitmap of 2**bits places;
    windows whose hash falls on an empty place are left out before anything is
    shuffled. The others form stretches, cut where more than ``longest`` words lie between two windows, so that no
    item reaches over a cut. Places count from the stretch's start and slot
    values are numbered, so a phrase that many documents hold gives the same
    stretch, named by its digest, in each. Only a stretch's first row has its ``doc_id``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                read, found = templates.read(text), []
                for n in widths:
                    hashes, places, begins = read.windows(n, inside=True)
                    at = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                    use = (only[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
                    found += zip(places[use].tolist(), hashes[use].astype(np.int64).tolist(), begins[use].tolist(), itertools.repeat(n))
                found.sort()
                cuts = [i for i in range(1, len(found)) if found[i][0] - found[i - 1][0] > longest]
                for low, high in itertools.pairwise([0, *cuts, len(found)] if found else []):
                    numbers, start = {}, found[low][0]
                    part = [(name, i - start, read.slots(begin, i + n, numbers)) for i, name, begin, n in found[low:high]]
                    stretch = xxhash.xxh128_digest(repr(part))
                    rows += [(None if k else doc, stretch, k == 0, *window) for k, window in enumerate(part)]
            out = pd.DataFrame(rows, columns=["doc_id", "stretch", "opens", "window", "place", "slots"])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInPandas(cut, "doc_id long, stretch binary, opens boolean, window long, place int, slots array<int>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_windows: int = 3, bits: int = 24) -> DataFrame:
    """Documents that hold benchmark questions, possibly with other slot values.

    Template windows of documents are hash-joined with those of the items. The
    windows of one alignment count if their slots are filled consistently: one
    value for each original value, though two may get the same. A document
    leaks an item if ``least_windows`` or more of its windows count for that
    item, or one that is a whole item too short for so many. Returns ``doc_id,
    item_ids, n_windows``, the last for the item with the most. Null and empty
    texts leak nothing; rows that share an id are judged as one document.
    Every item that shares a window is aligned by itself. Equal stretches of
    documents are compared once, so common phrases don't multiply.
    """
    items = stored(item_windows(benchmark, width, width + least_windows - 1), "benchmark-windows")
    longest, widths = items.agg(F.coalesce(F.max("place"), F.lit(0)), F.sort_array(F.collect_set("words"))).first()
    place = F.shiftrightunsigned("window", 64 - bits)
    filled = items.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(32767)).alias("bit"))
    bitmap = np.zeros(1 << bits - 3, np.uint8)  # 2 MB, whatever the benchmark's size
    for part, chunk in filled.groupBy("part").agg(F.expr("bitmap_construct_agg(bit)")).toLocalIterator():
        bitmap[part * 4096 : (part + 1) * 4096] = np.frombuffer(bytes(chunk), np.uint8)
    found = stored(stretches(docs, widths, longest, bits, bitmap), "stretches")
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("theirs").alias("a"), F.col("slots").alias("b")))))
    originals = F.array_distinct(F.transform("pairs", lambda p: p["a"]))
    aligned = (
        found.select("stretch", "window", "place", "slots").distinct()
        .join(items.select("window", "item_id", F.col("place").alias("start"), F.col("slots").alias("theirs"), "whole"), "window")
        .groupBy("stretch", "item_id", (F.col("place") - F.col("start")).alias("shift"))
        .agg(F.collect_set("place").alias("places"), F.max("whole").alias("whole"), pairs.alias("pairs"))
        .where(F.size(originals) == F.size("pairs"))
    )
    matched = aligned.select("stretch", "item_id", "whole", F.explode("places").alias("place")).groupBy("stretch", "item_id").agg(
        F.count_distinct("place").alias("n"), F.max("whole").alias("whole"))
    matched = stored(matched.groupBy("stretch").agg(F.collect_list(F.struct("item_id", "n", "whole")).alias("items")), "matched-stretches")
    of = lambda id: F.filter("all", lambda x: x["item_id"].eqNullSafe(id))
    told = lambda id: F.struct(
        id.alias("item_id"), F.aggregate(of(id), F.lit(0).cast("long"), lambda n, x: n + x["n"]).alias("n"), F.exists(of(id), lambda x: x["whole"]).alias("whole"))
    leaked = F.filter(
        F.transform(F.array_distinct(F.transform("all", lambda x: x["item_id"])), told), lambda x: (x["n"] >= least_windows) | x["whole"])
    return (
        found.where("opens").select("doc_id", "stretch").join(matched, "stretch")
        .groupBy("doc_id").agg(F.flatten(F.collect_list("items")).alias("all"))
        .select("doc_id", leaked.alias("leaked")).where(F.size("leaked") > 0)
        .select("doc_id", F.array_sort(F.transform("leaked", lambda x: x["item_id"])).alias("item_ids"),
                F.array_max(F.transform("leaked", lambda x: x["n"])).alias("n_windows"))
    )
