"""Nearest neighbours by counting collisions on single random projections.

Every vector is projected on random lines, and each line keeps its vectors in
sorted order. For a query, a window around its own projection widens on all
lines at once, each time by a fixed factor, as if the vectors were hashed anew
with wider buckets. Vectors that fall into the windows of enough lines are
verified by their true distance. Widening stops once any vector nearer than
the worst of the best found would almost surely have been seen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows of vectors and of queries that one task compares.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclass(frozen=True)
class CollisionRule:
    """Number of lines, share of them whose windows must hold a vector, widening factor, and chance to miss one in standard deviations."""

    lines: int = 64
    share: float = 0.55
    widen: float = 1.5
    deviations: float = 2.0
    seed: int = 7

    def reach(self) -> float:
        """Up to this part of the windows' half width, vectors almost surely reach the needed number of collisions."""
        # The chance p of a collision must keep p - deviations * sqrt(p (1 - p) / lines) at or above the share.
        p = self.share
        while p < 1 and p - self.deviations * math.sqrt(p * (1 - p) / self.lines) < self.share:
            p += 0.005
        low, high = 0.0, 8.0  # half width over distance, in standard deviations of a normal projection
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if math.erf(middle / math.sqrt(2)) < min(p, 0.999999) else (low, middle)
        return 1 / high


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                 rule: CollisionRule) -> list[tuple[int, int, float]]:
    """(query, vector, distance) of the nearest found among these vectors, the query's own row left out."""
    lines = np.random.default_rng(rule.seed).standard_normal((vectors.shape[1], rule.lines))
    places, targets = vectors @ lines, queries @ lines
    order = np.argsort(places, axis=0, kind="stable").T.copy()
    sorted_places = np.take_along_axis(places, order.T, axis=0).T.copy()
    step = float(np.median(np.abs(places - np.median(places, axis=0)))) / 1.5 or 1e-12
    need, reach, found = math.ceil(rule.share * rule.lines), rule.reach(), []
    for query_id, query, target in zip(query_ids.tolist(), queries, targets):
        low = high = np.array([np.searchsorted(s, t) for s, t in zip(sorted_places, target)])
        collisions = np.zeros(len(ids), dtype=np.int64)
        distance = np.full(len(ids), np.inf)
        checked = ids == query_id
        half, worst = step, math.inf
        while True:
            new_low = np.array([np.searchsorted(s, t - half, side="left") for s, t in zip(sorted_places, target)])
            new_high = np.array([np.searchsorted(s, t + half, side="right") for s, t in zip(sorted_places, target)])
            fresh = [part for o, a, b, c, d in zip(order, new_low, low, high, new_high) for part in (o[a:b], o[c:d])]
            collisions += np.bincount(np.concatenate(fresh), minlength=len(ids))
            low, high = new_low, new_high
            candidates = np.flatnonzero((collisions >= need) & ~checked)
            if len(candidates):
                distance[candidates] = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
                checked[candidates] = True
                if checked.sum() > k:
                    worst = np.partition(distance, k - 1)[k - 1]
            if checked.all() or half * reach >= worst:
                break
            half *= rule.widen
        best = np.lexsort((ids, distance))[:k]
        found += [(query_id, int(ids[i]), float(distance[i])) for i in best if distance[i] < np.inf]
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, rule: CollisionRule = CollisionRule()) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``: query_id, rank (from 1), vec_id, score.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``. A vector never finds its own id. Null vectors and ids,
    zero vectors and vectors with null or non-finite parts take no part; all
    others must have one length. With fewer candidates, all are returned.
    """
    usable = F.expr("""vec_id is not null and embedding is not null and size(embedding) > 0
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)""")

    def prepared(frame: DataFrame) -> DataFrame:
        return frame.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) embedding").where(usable)

    vectors, queries = prepared(vectors), prepared(queries)
    blocks, parts = (max(1, math.ceil(frame.count() / n)) for frame, n in ((vectors, BLOCK_ROWS), (queries, QUERY_ROWS)))

    def dealt(frame: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return frame.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("block", "part")

    def search(some: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if some.num_rows and asked.num_rows:
            (ids, data), (query_ids, wanted) = (
                (t["vec_id"].to_numpy(), np.stack([v.values.to_numpy() for v in t["embedding"]])) for t in (some, asked))
            rows = search_block(ids, data, query_ids, wanted, k, rule)
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_FOUND)], schema=_FOUND)

    found = dealt(vectors, "block", blocks, "part", parts).cogroup(dealt(queries, "part", parts, "block", blocks)).applyInArrow(
        search, "query_id long, vec_id long, score double").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
