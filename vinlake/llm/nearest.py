"""Approximate nearest neighbours by counting collisions of projections.

Each partition of vectors keeps, for every random direction, its vectors sorted
by projection.  A query opens a window around its own projection in each of
these arrays and widens all of them step by step (virtual rehashing).  A vector
that lies in enough windows is verified by its true distance; the search of a
partition ends once the nearest found so far lie within what the windows have
covered.  Partitions are searched alone and their best results merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 48
THRESHOLD = 0.6  # of all windows, those that must hold a vector before it is verified
WIDENING = 1.3
FIRST_WINDOW = 0.75  # of the distance bound that a query starts with
SEARCHED_TOGETHER = 64  # queries
QUERY_BLOCK = 4096
VECTOR_BLOCK = 16_384


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has finite components only and is not zero."""
    finite = f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return vectors.where(f"{vector} is not null and {finite} and exists({vector}, x -> x != 0)")


class SortedProjections:
    """The sorted arrays of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        rng = np.random.default_rng(vectors.shape[1])
        self.directions = rng.standard_normal((vectors.shape[1], DIRECTIONS))
        values = vectors @ self.directions
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(values, axis=0).T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        self.least_width = max(float(values.std()) / 100, 1e-12)

    def edges(self, ends: np.ndarray, side: str) -> np.ndarray:
        """Place of every query's window end in each array; ``ends`` has a row per query."""
        return np.stack([v.searchsorted(e, side) for v, e in zip(self.values, ends.T, strict=True)], axis=1)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and distances of the ``k`` nearest found, nearest first.

        The vectors beside a query in each array give a first bound of its
        distances, so that its windows open at a useful width.  The last windows
        are as wide as the ``k``-th distance found: a vector at that distance
        lies in each of them with probability 0.68.
        """
        n, centres = len(self.ids), queries @ self.directions
        need = int(np.ceil(THRESHOLD * DIRECTIONS))
        low = high = self.edges(centres, "left")
        beside = np.concatenate([np.maximum(low - 1, 0), np.minimum(low, n - 1)], axis=1)
        found = [Nearest(self, i, q, k) for i, q in zip(own, queries, strict=True)]
        for one, places in zip(found, beside, strict=True):
            one.verify(np.unique(self.order[np.tile(np.arange(DIRECTIONS), 2), places]))
        radius = np.array([max(FIRST_WINDOW * one.reach, self.least_width) for one in found])
        counts = np.zeros((len(found), n), np.int64)
        active = np.arange(len(found))
        while len(active):
            new_low = self.edges(centres[active] - radius[active, None], "left")
            new_high = self.edges(centres[active] + radius[active, None], "right")
            going = []
            for row, i in enumerate(active):
                ring = [o[a:b] for o, a, b in zip(self.order, new_low[row], low[row], strict=True)]
                ring += [o[a:b] for o, a, b in zip(self.order, high[row], new_high[row], strict=True)]
                counts[i] += np.bincount(np.concatenate(ring), minlength=n)
                found[i].verify(np.flatnonzero(counts[i] >= need))
                if found[i].reach > radius[i] and new_high[row].sum() - new_low[row].sum() < n * DIRECTIONS:
                    going.append(row)
                    radius[i] = min(radius[i] * WIDENING, found[i].reach)
            active, low, high = active[going], new_low[going], new_high[going]
        return [(one.ids, one.distances) for one in found]


class Nearest:
    """The ``k`` nearest vectors that one query has verified so far."""

    def __init__(self, index: SortedProjections, own: int, query: np.ndarray, k: int):
        self.index, self.query, self.k = index, query, k
        self.seen = index.ids == own
        self.ids, self.distances = np.zeros(0, np.int64), np.zeros(0)

    @property
    def reach(self) -> float:
        """Distance of the ``k``-th vector, infinite while there are fewer."""
        return float(self.distances[-1]) if len(self.ids) == self.k else np.inf

    def verify(self, places: np.ndarray) -> None:
        """Take in the vectors at ``places`` by their true distance."""
        places = places[~self.seen[places]]
        self.seen[places] = True
        apart = self.index.vectors[places] - self.query
        distances = np.append(self.distances, np.sqrt(np.einsum("ij,ij->i", apart, apart)))
        ids = np.append(self.ids, self.index.ids[places])
        if len(ids) > self.k:
            near = np.flatnonzero(distances <= np.partition(distances, self.k - 1)[self.k - 1])
            ids, distances = ids[near], distances[near]
        best = np.lexsort((ids, distances))[: self.k]
        self.ids, self.distances = ids[best], distances[best]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each query row its ``k`` nearest vectors by Euclidean distance:
    ``query_id``, ``rank`` (from 1), the neighbour's ``key`` and ``score``.

    Both frames need ``key`` (long) and ``vector``.  Vectors that are null, zero
    or hold null or non-finite components take no part, and only vectors of one
    length are compared.  A query never finds rows of its own key.  Ties go to
    the smaller key.  Queries are taken in blocks of bounded size, each against
    all vectors.
    """
    spark = vectors.sparkSession
    clean = usable(vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")), "v").where("id is not null")
    asked = usable(queries.select(F.col(key).alias("id"), F.col(vector).alias("v")), "v").where("id is not null").dropDuplicates(["id"])
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    found = None
    for b in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toPandas()  # about QUERY_BLOCK rows
        block = spark.sparkContext.broadcast([(int(i), np.asarray(v, dtype=np.float64)) for i, v in zip(rows["id"], rows["v"], strict=True)])
        part = clean.mapInPandas(lambda frames, block=block: search_partition(frames, block.value, k), "query_id long, vec_id long, score double")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("vec_id").alias(key), "score")
    )


def search_partition(frames: Iterable[pd.DataFrame], queries: list[tuple[int, np.ndarray]], k: int) -> Iterator[pd.DataFrame]:
    """The best ``k`` of one partition for each query."""
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for frame in blocks_of(frames, VECTOR_BLOCK):
        for length, group in frame.groupby(frame["v"].map(len)):
            index = SortedProjections(group["id"].to_numpy(np.int64), np.stack(group["v"]).astype(np.float64))
            asked = [(own, query) for own, query in queries if len(query) == length]
            for start in range(0, len(asked), SEARCHED_TOGETHER):
                owns, rows = zip(*asked[start : start + SEARCHED_TOGETHER], strict=True)
                for own, (ids, distances) in zip(owns, index.search(np.array(owns), np.stack(rows), k), strict=True):
                    if own in best:
                        ids, distances = np.append(best[own][0], ids), np.append(best[own][1], distances)
                        top = np.lexsort((ids, distances))[:k]
                        ids, distances = ids[top], distances[top]
                    best[own] = (ids, distances)
    for own, (ids, distances) in best.items():
        yield pd.DataFrame({"query_id": own, "vec_id": ids, "score": distances})


def blocks_of(frames: Iterable[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``rows`` rows."""
    held, n = [], 0
    for frame in frames:
        if len(frame):
            held.append(frame)
            n += len(frame)
        if n >= rows:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)
