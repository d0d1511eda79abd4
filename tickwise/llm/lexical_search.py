"""Ranked lexical search: the best documents of every query, found by a dual-tree search."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.corpus import stored

#: Stands for a missing document id between stages; sorts before every id.
NO_ID = -(1 << 63)

#: UTF-8 bytes inside terms: ASCII letters and digits, A-Z as a-z, and every other character.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERMS).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, term, tf``: each document's length in terms, and which of the
    vocabulary it holds how often. Documents without terms have no row."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if found := terms(text):
                    tf = Counter(found)
                    held = tf.keys() & vocabulary.keys()
                    rows.append((doc_id, len(found), [vocabulary[t] for t in held], [tf[t] for t in held]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "term", "tf"])

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(count, "doc_id long, n long, term array<int>, tf array<int>")


def _halves(rows: np.ndarray, values: np.ndarray, leaf: int) -> np.ndarray:
    """Order rows so that halves of halves are alike: split at the median of the coordinate that varies most."""
    if len(rows) <= leaf:
        return rows
    part = values[rows]
    order = rows[np.argsort(part[:, part.var(axis=0).argmax()], kind="stable")]
    middle = leaf * math.ceil(len(rows) / leaf / 2)
    return np.concatenate([_halves(order[:middle], values, leaf), _halves(order[middle:], values, leaf)])


def _maxima(values: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Coordinate maxima of a hierarchy over ordered rows, from its leaves to its root."""
    levels = [np.maximum.reduceat(values, np.arange(0, len(values), leaf), axis=0)]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2), axis=0))
    return levels


class QueryTree:
    """Queries as vectors of term weights under a hierarchy of coordinate maxima.

    Keeps the ``k`` best documents of each query seen so far. A pair of nodes is
    pruned if even its maxima score below the weakest k-th score of its queries,
    so nothing that belongs to a result is lost.
    """

    def __init__(self, weights: np.ndarray, k: int, floors: np.ndarray, leaf: int = 8):
        self.order = _halves(np.arange(len(weights)), weights, leaf)
        self.weights, self.k, self.leaf = weights[self.order], k, leaf
        self.levels = _maxima(self.weights, leaf)
        self.floors = np.maximum(floors[self.order], 1)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in weights]

    def search(self, ids: np.ndarray, impacts: np.ndarray, leaf: int = 32) -> None:
        """Compare all queries with documents given by ``ids`` and the ``impacts`` of their terms."""
        order = _halves(np.arange(len(ids)), impacts, leaf) if len(ids) > leaf else np.arange(len(ids))
        self.ids, self.impacts, self.doc_leaf = ids[order], impacts[order], leaf
        self.doc_levels = _maxima(self.impacts, leaf)
        self._visit(len(self.levels) - 1, 0, len(self.doc_levels) - 1, np.zeros(1, np.int64))

    def _visit(self, level: int, node: int, doc_level: int, docs: np.ndarray) -> None:
        span = self.leaf << level
        mine = slice(node * span, (node + 1) * span)
        held = np.flatnonzero(self.levels[level][node])
        bounds = self.doc_levels[doc_level][np.ix_(docs, held)] @ self.levels[level][node][held]
        good = bounds >= self.floors[mine].min()
        docs, bounds = docs[good], bounds[good]
        if not len(docs):
            return
        if level == doc_level == 0:
            self._score(mine, held, docs[np.argsort(-bounds)])
            return
        if doc_level:
            doc_level, docs = doc_level - 1, np.concatenate([2 * docs, 2 * docs + 1])
            docs = docs[docs < len(self.doc_levels[doc_level])]
        if level:
            for child in (2 * node, 2 * node + 1):
                if child < len(self.levels[level - 1]):
                    self._visit(level - 1, child, doc_level, docs)
        else:
            self._visit(level, node, doc_level, docs)

    def _score(self, mine: slice, held: np.ndarray, docs: np.ndarray) -> None:
        """Score the leaves' documents, those with the highest bounds first."""
        weights = self.weights[mine][:, held]
        for some in np.array_split(docs, max(1, len(docs) // 16)):
            rows = (some[:, None] * self.doc_leaf + np.arange(self.doc_leaf)).ravel()
            rows = rows[rows < len(self.ids)]
            scores = weights @ self.impacts[np.ix_(rows, held)].T
            for query, row in enumerate(scores, mine.start):
                good = row >= self.floors[query]
                if good.any():
                    score = np.concatenate([self.best[query][0], row[good].astype(np.int64)])
                    doc = np.concatenate([self.best[query][1], self.ids[rows[good]]])
                    top = np.lexsort([doc, -score])[: self.k]
                    self.best[query] = score[top], doc[top]
                    if len(top) == self.k:
                        self.floors[query] = max(self.floors[query], score[top[-1]])

    def results(self) -> pd.DataFrame:
        sizes = [len(score) for score, _ in self.best]
        return pd.DataFrame({
            "query": np.repeat(self.order, sizes), "doc_id": np.concatenate([doc for _, doc in self.best]),
            "score": np.concatenate([score for score, _ in self.best])})


def _block_results(docs: DataFrame, block: pd.DataFrame, k: int, slices: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents of each row of ``block``, whose ``text`` is the query."""
    wanted = [sorted(set(terms(text))) for text in block["text"]]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    n_docs, length = vectors.agg(F.count("*"), F.sum("n")).first()
    held_by = dict(vectors.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    weigh = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by.get(term, 0) + 1)))
    entries = np.array([(q, vocabulary[t], weigh(vocabulary[t])) for q, held in enumerate(wanted) for t in held], np.int64).reshape(-1, 3)
    shape = (len(block), max(1, len(vocabulary)))

    def search(vectors: DataFrame, floors: np.ndarray) -> DataFrame:
        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weights = np.zeros(shape)
            weights[entries[:, 0], entries[:, 1]] = entries[:, 2]
            tree, rows = QueryTree(weights, k, floors), max(64, (1 << 22) // shape[1])
            for batch in batches:
                for start in range(0, len(batch), rows):
                    some = batch.iloc[start : start + rows]
                    size = np.repeat(some["n"].to_numpy(), some["term"].str.len())
                    tf, impacts = np.concatenate(some["tf"].to_list()).astype(np.int64), np.zeros((len(some), shape[1]))
                    row = np.repeat(np.arange(len(some)), some["term"].str.len())
                    impacts[row, np.concatenate(some["term"].to_list())] = (10**9 * tf) // (1000 * tf + 20 * (50 + (50 * size * n_docs) // length))
                    tree.search(some["doc_id"].to_numpy(), impacts)
            yield tree.results()

        return vectors.where(F.size("term") > 0).mapInPandas(best, "query long, doc_id long, score long")

    # the k-th scores of one slice bound those of all documents from below
    slice_of = F.pmod(F.xxhash64("doc_id"), F.lit(slices))
    some = stored(search(vectors.where(slice_of == 0), np.zeros(len(block))), "first-slice")
    floors = np.zeros(len(block))
    for query, floor in _top(some, k).where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = floor
    return _top(some.union(search(vectors.where(slice_of != 0), floors)), k)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_items: int = 256, slices: int = 64) -> DataFrame:
    """``item_id, rank, doc_id, score``: for every item the ``k`` documents that fit its text best.

    A term scores the higher the rarer it is among ``docs`` (doc_id, text) and
    the larger its share of a document; terms that an item repeats count once.
    Equal scores rank by id, a missing id first. Items (item_id, text) are
    taken in blocks of about ``block_items``, each of which is compared with
    all documents. Repeated items count once, repeated documents each. Null or
    empty texts find nothing and are not found.
    """
    items = stored(items.select("item_id", "text").distinct(), "items")
    blocks = -(-items.count() // block_items)
    found = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long, rank int").withColumn(
        "item_id", F.lit(None).cast(items.schema["item_id"].dataType))
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toPandas()
        if len(block):
            names = items.sparkSession.createDataFrame(
                list(enumerate(x if x == x else None for x in block["item_id"].tolist())), "query long, item_id long")
            found = found.unionByName(_block_results(docs, block, k, slices).join(F.broadcast(names), "query"))
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
