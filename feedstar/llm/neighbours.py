"""Nearest vectors by inner product, through collision counts over random projections."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.session import shared_folder

#: Random projections; the share of them that must collide; the share of a block that may be verified.
PROJECTIONS, COLLIDING, VERIFIED = 48, 0.6, 0.4
#: Vectors in a block of the index and in a block of queries.
BLOCK, QUERY_BLOCK = 8192, 4096


class ProjectionIndex:
    """Sorted arrays of one-dimensional projections.

    Vectors are lengthened by one component to a common norm, which makes the
    largest inner product the smallest distance.  A query opens a window
    around its own place in every array and widens all windows together until
    enough vectors lie in the windows of enough arrays.
    """

    def __init__(self, vectors: np.ndarray, projections: int = PROJECTIONS, seed: int = 11) -> None:
        self.vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        self.longest = norms.max()
        unit = vectors / self.longest
        missing = np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, projections))
        placed = unit @ self.lines[:-1] + missing[:, None] * self.lines[-1]
        self.sorted = np.sort(placed, axis=0).T.copy()
        # Where each vector stands in each array; a window is a range of these places.
        places = np.argsort(np.argsort(placed, axis=0), axis=0).T
        self.places = np.ascontiguousarray(places, np.uint16 if len(vectors) < 1 << 16 else np.uint32)

    def nearest(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, count: int, colliding: float, verified: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """(positions, inner products) of the *count* best found for each query, its own row left out."""
        size, lines = len(self.vectors), len(self.places)
        at = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ self.lines[:-1]
        radii = [0.6 * 1.35**k for k in range(9)]
        low, high = (np.stack([[np.searchsorted(self.sorted[j], at[:, j] + sign * r, side) for j in range(lines)] for r in radii]) for sign, side in ((-1, "left"), (1, "right")))
        kind, enough, found, level = self.places.dtype, min(size, count + 1 + int(verified * size)), [], 0
        single = self.vectors.astype(np.float32)
        for q, query in enumerate(queries):
            # Queries need much the same width, so begin just below the last one's.
            for level in range(max(0, level - 1), len(radii)):
                start, end = low[level, :, q], high[level, :, q]
                # Unsigned, so places before the window count as far beyond it.
                inside = self.places - start.astype(kind)[:, None] < (end - start).astype(kind)[:, None]
                near = np.flatnonzero(inside.sum(0, dtype=np.uint8) >= colliding * lines)
                if len(near) >= enough:
                    break
            else:
                near = np.arange(size)
            near = near[ids[near] != own[q]]
            if len(near) > count:
                rough = single.take(near, axis=0) @ query.astype(np.float32)
                near = near[rough >= np.partition(rough, -count)[-count] - 1e-4 * self.longest * np.linalg.norm(query)]
            # Summed row by row, so that equal vectors get equal products.
            products = (self.vectors[near] * query).sum(1)
            best = np.lexsort((ids[near], -products))[:count]
            found.append((near[best], products[best]))
        return found


def _search(count: int, colliding: float, verified: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(rows):
            # Vectors of another length have no inner product with a query.
            for width, some in queries.groupby(queries["vector"].map(len)):
                fit = rows[rows["vector"].map(len) == width]
                if len(fit):
                    ids, own = fit["id"].to_numpy(), some["id"].to_numpy()
                    index = ProjectionIndex(np.stack(fit["vector"].to_numpy()).astype(float))
                    found = index.nearest(np.stack(some["vector"].to_numpy()).astype(float), own, ids, count, colliding, verified)
                    sizes = [len(near) for near, _ in found]
                    parts.append(pd.DataFrame({
                        "query_id": np.repeat(own, sizes), "vec_id": ids[np.concatenate([near for near, _ in found])],
                        "score": np.concatenate([score for _, score in found]),
                    }))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype=float)})

    return run


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, vector`` rows, in double precision, of vectors that have a direction: no null or non-finite component, not all zero."""
    numbers = F.col("vector")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & numbers.isNotNull() & finite & F.exists(numbers, lambda x: x != 0))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id", vector: str = "embedding",
    colliding: float = COLLIDING, verified: float = VERIFIED, block: int = BLOCK,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the *count* largest inner products found for each row of *queries*.

    Every vector is indexed, in blocks of about *block*; blocks of queries
    meet every block of the index, and each such pair is one bounded task.
    Its best rows are merged by query.  Scores are exact; which rows are found
    is approximate, and *verified* trades time for recall.

    A row isn't its own neighbour.  Vectors that are null, zero or hold null
    or non-finite components take no part.  Ties go to the smaller id.
    """
    shared_folder(vectors.sparkSession)
    rows, asked = usable_vectors(vectors, key, vector), usable_vectors(queries, key, vector)
    blocks, query_blocks = (max(1, -(-x.count() // most)) for x, most in ((rows, block), (asked, QUERY_BLOCK)))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = asked.select("id", "vector", part(query_blocks).alias("q"), every(blocks).alias("b"))
    right = rows.select("id", "vector", every(query_blocks).alias("q"), part(blocks).alias("b"))
    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInPandas(_search(count, colliding, verified), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
