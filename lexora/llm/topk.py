"""Exact top-k by inner product, read from sorted lists without random access.

Each component has two sorted lists of a run of vectors: falling for queries with
a positive component there, rising for the others.  All queries of a batch read the lists
together, from the end that gives them most.  For every vector they keep what was
read, which with the worst value of each unread list is a lower bound of its
score, and with the value reached an upper bound.  Reading stops when few
vectors can still be among a query's best, and the scores of those are settled.  The best
found so far go on to the next run, so later runs are left earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexora.llm.shared import map_rows
from lexora.session import cut_lineage

BLOCK = 2048  # vectors that a batch of queries meets in one group
QUERIES = 2048  # in a batch
RUN = 512  # vectors with their own sorted lists
DEPTHS = (0.75, 0.875, 1)  # shares of the lists after which the bounds are compared
FEW = 1 / 32  # of all pairs of a query and a vector: their scores are settled one by one
NONE = -(1 << 62)  # stands for the score of a place that is still free


class Batch:
    """Queries that read runs of vectors together, with the ``k`` best that each has found.

    ``kind`` is the type to calculate in: float where all scores are below 2**53 and so exact, else int64.
    """

    def __init__(self, ids: list[int], queries: list[list[int]], k: int, kind: type = np.float64):
        self.own, self.queries, self.k = np.array(ids), np.array(queries, kind), k
        self.halves = np.hstack((np.maximum(self.queries, 0), np.minimum(self.queries, 0)))
        self.ids = np.zeros((len(ids), k), np.int64)
        self.scores = np.full((len(ids), k), NONE, kind)

    def read(self, ids: list[int], vectors: list[list[int]]) -> None:
        """Take the best of a run of vectors."""
        names, values = np.array(ids), np.array(vectors, self.queries.dtype)
        n = len(names)
        order = np.argsort(values, axis=0, kind="stable")
        order = np.hstack((order[::-1], order))  # two lists for each component
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
        both = np.hstack((values, values))
        lists = np.arange(both.shape[1])
        others = names != self.own[:, None]
        known, done = np.zeros((len(self.own), n), both.dtype), 0
        for depth in DEPTHS:
            until = max(1, int(depth * n))
            known += self.halves @ np.where((place >= done) & (place < until), both, 0).T
            unread = (place >= until).astype(both.dtype).T
            least = self.scores[:, -1]
            if (least == NONE).any() and n > self.k:
                low = known + (self.halves * both[order[-1], lists]) @ unread
                low[~others] = NONE
                least = np.maximum(least, np.partition(low, -self.k, axis=1)[:, -self.k])
            high = known + (self.halves * both[order[until - 1, lists], lists]) @ unread
            left, done = others & (high >= least[:, None]), until
            if left.mean() <= FEW:
                break
        query, vector = np.nonzero(left)
        if done == n:
            scores = known[query, vector]
        else:
            scores = np.einsum("ij,ij->i", self.queries[query], values[vector])
        self._keep(query, names[vector], scores)

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """The k best of those kept and the new ones; equal scores by smaller id."""
        query = np.concatenate((np.repeat(np.arange(len(self.own)), self.k), query))
        ids, scores = np.concatenate((self.ids.ravel(), ids)), np.concatenate((self.scores.ravel(), scores))
        order = np.lexsort((ids, -scores, query))
        first = np.searchsorted(query[order], np.arange(len(self.own)))
        best = order[first[:, None] + np.arange(self.k)]
        self.ids, self.scores = ids[best], scores[best]

    def found(self) -> Iterator[tuple[int, int, int]]:
        """(query id, vector id, score) of all that were kept."""
        query, place = np.nonzero(self.scores != NONE)
        columns = self.own[query], self.ids[query, place], self.scores[query, place].astype(np.int64)
        return zip(*(c.tolist() for c in columns))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector``, a list of integers.  A query's own id is no
    candidate; a query id that is repeated counts once, with its least vector.  Returns ``query_id, rank, vec_id, score``,
    fewer than ``k`` rows where there are fewer candidates.  Missing components of shorter
    vectors count as 0.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors, queries = (cut_lineage(x.select("vec_id", "vector")) for x in (vectors, queries))
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x).cast("double"))))
    sizes = F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(largest, F.lit(0.0))
    (n, width, most), (asked, wide, more) = vectors.select(*sizes).first(), queries.select(*sizes).first()
    width = max(width, wide)
    kind = np.float64 if width * most * more < 1 << 53 else np.int64
    blocks, parts = -(-n // BLOCK) or 1, -(-asked // QUERIES) or 1

    def dealt(rows: DataFrame, own: int, other: int, query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        keys = (each.alias("block"), mine.alias("part")) if query else (mine.alias("block"), each.alias("part"))
        full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector")))
        return rows.select(*keys, F.lit(not query).alias("candidate"), "vec_id", full.alias("vector"))

    def start():
        asking: tuple[list, list] = [], []
        run: tuple[list, list] = [], []
        state: dict = {"key": None, "batch": None}

        def read() -> None:
            if run[0] and asking[0]:
                state["batch"] = state["batch"] or Batch(*asking, k, kind)
                state["batch"].read(*run)
            for part in run:
                part.clear()

        def step(*row) -> Iterator[tuple]:
            if state["key"] != row[:2]:
                read()
                if state["batch"]:
                    yield from state["batch"].found()
                state.update(key=row[:2], batch=None)
                for part in asking:
                    part.clear()
            if row:
                _, _, candidate, vec_id, vector = row
                rows = run if candidate else asking
                rows[0].append(vec_id)
                rows[1].append(vector)
                if len(run[0]) == RUN:
                    read()

        return step

    pairs = dealt(vectors, blocks, parts, False).unionByName(dealt(queries, parts, blocks, True))
    met = pairs.repartition("block", "part").sortWithinPartitions("block", "part", "candidate")  # queries first
    found = map_rows(met, start, "query_id long, vec_id long, score long", at_end=True)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
