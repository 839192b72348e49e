"""Exact top-k search by integer inner product, using a pivot-distance index (Jagadish et al., 2005).

The index is sorted by each vector's nearest pivot and its distance from that pivot, so a contiguous range
of it is an annulus around a pivot. By the triangle inequality, the gap between a query's distance from the
pivot and the annulus is a lower bound on its distance from any vector in the annulus, and

    q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2

converts that into an upper bound on the scores in the annulus. A query starts at the annulus matching its
own distance and expands outwards and inwards until the bound falls below its current k-th best score.

Queries are processed in blocks of bounded size, each broadcast only for the duration of its index scan. A block
first searches its queries' nearest pivots, then uses the resulting scores to prune other pivots from the scan.
Pruning effectiveness depends on the data: without any clusters, every vector is scored. The result is exact
either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import with_columns, aggregate_by
from rxledger.functions.scratch import materialise, new_scratch_path
from rxledger.functions.windows import over
from rxledger.llm.arrays import expand_segment_indices
from rxledger.llm.parcels import Batches
from rxledger.llm.sampling import hash_sample
from rxledger.llm.tasks import map_batches, map_partitions

INDEX_SCHEMA = (
    "pivot int, distance double, squared_length double, vec_id long, vector array<long>"
)
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
NO_SCORE = np.iinfo(np.int64).min
# Below this squared norm, every inner product fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62
MAX_PIVOTS = 2048
KMEANS_ITERATIONS = 5
# Maximum number of values (32 MB) in a block's query vectors and top-k results.
BLOCK_CELLS = 1 << 22


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x.cast("double"))),
    )


@dataclass(frozen=True)
class PivotIndex:
    """A materialised index with its pivots, and the radius and maximum squared norm of each pivot's cluster."""

    entries: DataFrame
    pivots: np.ndarray
    radii: np.ndarray
    squared_lengths: np.ndarray

    @classmethod
    def build(
        cls, vectors_df: DataFrame, pivots: int | None = None, sample_size: int = 20_000
    ) -> PivotIndex:
        """Build an index from the ``vec_id`` and integer ``vector`` columns. Other columns may have any names.

        Pivots are k-means centroids fitted on at most ``sample_size`` vectors. Their number defaults to a
        quarter of the square root of the row count. They affect search speed but never the results.

        Rows are ignored if the id, the vector or any component is null, or if their scores could overflow.
        Duplicate ids are resolved by keeping the greatest vector. Short vectors are zero-padded.
        """
        valid_df = materialise(_get_valid_vectors(vectors_df))
        row_count, width = aggregate_by(
            valid_df, [], rows="count(*)", width="coalesce(max(size(vector)), 0)"
        ).first()
        sample = (
            hash_sample(valid_df, "vec_id", sample_size, row_count)
            .toArrow()["vector"]
            .combine_chunks()
        )
        centroids = _fit_kmeans(
            _to_matrix(sample, width),
            pivots or min(math.isqrt(row_count) // 4 + 1, MAX_PIVOTS),
        )
        # Include the id in the range key so that identical vectors are still spread across partitions.
        range_key = ["pivot", "distance", "vec_id"]
        entries_df = materialise(
            _assign_pivots(valid_df, centroids)
            .repartitionByRange(*range_key)
            .sortWithinPartitions(*range_key)
        )
        radii, squared_norms = np.zeros((2, len(centroids)))
        for row in aggregate_by(
            entries_df, ["pivot"], radius="max(distance)", squared="max(squared_length)"
        ).collect():
            radii[row.pivot], squared_norms[row.pivot] = row.radius, row.squared
        return cls(entries_df, centroids, radii, squared_norms)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        block_size: int = 16_384,
        annulus_size: int = 128,
    ) -> DataFrame:
        """Return up to ``k`` best matches per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema and validation rules as indexed rows. A query never matches the row
        with its own id. Ties are broken by the smaller id. An empty index or query set returns no rows.
        Queries are processed ``block_size`` at a time, or fewer for high-dimensional vectors or large ``k``.
        """
        if min(k, block_size, annulus_size) < 1:
            raise ValueError("k and the sizes must be positive")
        spark = queries_df.sparkSession
        block_size = min(
            block_size, max(BLOCK_CELLS // (self.pivots.shape[1] + 2 * k), 1)
        )
        folder = new_scratch_path(spark, "matches")
        spark.createDataFrame([], RESULT_SCHEMA).limit(0).write.parquet(folder)
        # Sort by pivot so that the queries in a block can prune the same parts of the index.
        query_iterator = materialise(
            _assign_pivots(_get_valid_vectors(queries_df), self.pivots).orderBy(
                "pivot", "vec_id"
            )
        ).toLocalIterator()
        while rows := list(islice(query_iterator, block_size)):
            ids, nearest_pivots = (
                np.array([row[name] for row in rows]) for name in ("vec_id", "pivot")
            )
            vectors = _to_matrix(
                pa.array([row.vector for row in rows], pa.list_(pa.int64())),
                self.pivots.shape[1],
            )
            block = QueryBlock(
                ids,
                vectors,
                nearest_pivots,
                np.full(len(ids), NO_SCORE),
                self.pivots,
                k,
                annulus_size,
            )
            self._answer(block, folder)
        return spark.read.schema(RESULT_SCHEMA).parquet(folder)

    def _answer(self, block: QueryBlock, folder: str) -> None:
        """Append the block's top-k matches to the results in ``folder``."""
        with self._scan(
            block, np.unique(block.homes).tolist(), at_home=True
        ) as matches_df:
            initial_top_k_df = materialise(_select_top_k(matches_df, block.k))
        thresholds = dict(
            initial_top_k_df.filter(F.col("rank") == block.k)
            .select("query_id", "score")
            .collect()
        )
        block.floors = np.array(
            [thresholds.get(query_id, NO_SCORE) for query_id in block.ids.tolist()]
        )

        def should_scan(pivot: int) -> bool:
            distances = block.distances_from(pivot)
            upper_bounds = block.highest_scores(
                distances, 0, self.radii[pivot], self.squared_lengths[pivot]
            )
            return ((upper_bounds >= block.floors) & (block.homes != pivot)).any()

        with self._scan(
            block, list(filter(should_scan, range(len(self.pivots)))), at_home=False
        ) as other_matches_df:
            _select_top_k(
                initial_top_k_df.drop("rank").union(other_matches_df), block.k
            ).write.parquet(folder, mode="append")

    @contextmanager
    def _scan(
        self, block: QueryBlock, pivots: list[int], at_home: bool
    ) -> Iterator[DataFrame]:
        """Yield each task's top-k matches in ``pivots``, for each pivot's own queries if ``at_home``, else the others.

        Materialise the result inside the context. The broadcast is destroyed on exit so that blocks do not accumulate.
        """
        broadcast_block = self.entries.sparkSession.sparkContext.broadcast(block)

        def scan_partition(batches: Batches) -> Batches:
            top_k = TopKAccumulator(broadcast_block.value)
            for batch in batches:
                for run in _split_sorted_runs(batch):
                    top_k.expand(run, at_home)
            yield top_k.to_batch()

        candidates_df = self.entries.filter(F.col("pivot").isin(pivots))
        try:
            yield map_partitions(
                candidates_df, scan_partition, "query_id long, vec_id long, score long"
            )
        finally:
            broadcast_block.destroy()


@dataclass
class QueryBlock:
    """A block of queries with their nearest pivots (``homes``) and minimum score thresholds (``floors``)."""

    ids: np.ndarray
    vectors: np.ndarray
    homes: np.ndarray
    floors: np.ndarray
    pivots: np.ndarray
    k: int
    annulus_size: int

    def __post_init__(self) -> None:
        self.squared_lengths = np.square(self.vectors, dtype=float).sum(axis=1)

    def distances_from(self, pivot: int) -> np.ndarray:
        return np.linalg.norm(self.vectors - self.pivots[pivot], axis=1)

    def highest_scores(
        self,
        distances: np.ndarray,
        inner_radius: float,
        outer_radius: float,
        squared_length: float,
    ) -> np.ndarray:
        """Return an upper bound on each query's score within an annulus, with a margin for rounding error."""
        min_distances = np.maximum(
            np.maximum(inner_radius - distances, distances - outer_radius), 0
        )
        squared_norm_sums = self.squared_lengths + squared_length
        return (squared_norm_sums - min_distances**2) / 2 + 1e-9 * (
            squared_norm_sums + distances**2 + outer_radius**2
        )


class TopKAccumulator:
    """Tracks the top-k matches found by one task for each query in a block."""

    def __init__(self, block: QueryBlock):
        self.block = block
        self.scores = np.full((len(block.ids), block.k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.floors = block.floors.copy()
        self.pairs_scored = 0

    def expand(self, run: pa.RecordBatch, at_home: bool) -> None:
        """Search one pivot's sorted entries, expanding outwards and inwards from each query's distance to the pivot."""
        block, pivot = self.block, run["pivot"][0].as_py()
        ids, radii, squared_norms = (
            run[name].to_numpy() for name in ("vec_id", "distance", "squared_length")
        )
        vectors = _to_matrix(run["vector"], block.pivots.shape[1])
        max_squared_norm = squared_norms.max()
        annuli = [
            slice(start, start + block.annulus_size)
            for start in range(0, len(ids), block.annulus_size)
        ]
        distances = block.distances_from(pivot)
        start_annulus = (
            np.minimum(radii.searchsorted(distances), len(ids) - 1)
            // block.annulus_size
        )
        for outwards in (True, False):
            is_active = (block.homes == pivot) == at_home
            for annulus_index, annulus in (
                enumerate(annuli) if outwards else reversed(list(enumerate(annuli)))
            ):
                has_started = is_active & ((start_annulus <= annulus_index) == outwards)
                upper_bounds = block.highest_scores(
                    distances, radii[annulus][0], radii[annulus][-1], max_squared_norm
                )
                is_active &= ~(has_started & (upper_bounds < self.floors))
                if (query_indices := np.flatnonzero(has_started & is_active)).size:
                    self._offer(
                        query_indices, ids[annulus], vectors[annulus], max_squared_norm
                    )

    def _offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        max_squared_norm: float,
    ) -> None:
        # Floating point is many times faster, and exact as long as no sum can exceed 2^53.
        dtype = (
            float
            if self.block.squared_lengths[query_indices].max() * max_squared_norm
            < 2.0**104
            else np.int64
        )
        scores = (
            self.block.vectors[query_indices].astype(dtype) @ vectors.astype(dtype).T
        ).astype(np.int64)
        scores[self.block.ids[query_indices, None] == ids] = NO_SCORE
        self.pairs_scored += scores.size
        meets_threshold = scores.max(axis=1) >= self.floors[query_indices]
        query_indices, scores = query_indices[meets_threshold], scores[meets_threshold]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k_indices = np.lexsort((ids, ~scores), axis=1)[:, : self.block.k]
        self.ids[query_indices], self.scores[query_indices] = (
            np.take_along_axis(array, top_k_indices, axis=1) for array in (ids, scores)
        )
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )

    def to_batch(self) -> pa.RecordBatch:
        is_match = (self.scores > NO_SCORE) & (self.scores >= self.floors[:, None])
        query_ids = self.block.ids[np.nonzero(is_match)[0]]
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_match],
                "score": self.scores[is_match],
            }
        )


def _get_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return aggregate_by(valid_df, ["vec_id"], vector="max(vector)")


def _assign_pivots(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(pivots)

    def add_index_keys(batch: pa.RecordBatch) -> dict:
        vectors = _to_matrix(batch["vector"], broadcast_pivots.value.shape[1]).astype(
            float
        )
        nearest_pivots = _find_nearest_pivots(vectors, broadcast_pivots.value)
        return {
            "pivot": nearest_pivots.astype(np.int32),
            "distance": np.linalg.norm(
                vectors - broadcast_pivots.value[nearest_pivots], axis=1
            ),
            "squared_length": np.square(vectors).sum(axis=1),
            "vec_id": batch["vec_id"],
            "vector": batch["vector"],
        }

    return map_batches(rows, add_index_keys, INDEX_SCHEMA)


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    ranked_df = with_columns(
        matches_df, rank=f"row_number() {over(['query_id'], 'score DESC, vec_id')}"
    )
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _split_sorted_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch, which may span several files, wherever the pivot changes or the distance decreases."""
    pivots = batch["pivot"].to_numpy()
    distances = batch["distance"].to_numpy()
    boundaries = [
        0,
        *(
            np.flatnonzero((np.diff(pivots) != 0) | (np.diff(distances) < 0)) + 1
        ).tolist(),
        len(batch),
    ]
    return (
        batch[start:end]
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width``. Truncated components would only be multiplied by zero."""
    row_indices, column_indices = expand_segment_indices(
        vectors.value_lengths().to_numpy()
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = column_indices < width
    matrix[row_indices[in_bounds], column_indices[in_bounds]] = (
        vectors.flatten().to_numpy()[in_bounds]
    )
    return matrix


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(pivots).sum(axis=1) / 2
    chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate(
        [(half_squared_norms - chunk @ pivots.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the k-means centroids of a randomly ordered sample, or just the origin if the sample is empty."""
    sample = sample.astype(float) if len(sample) else np.zeros((1, sample.shape[1]))
    centroids = sample[:num_clusters]
    for _ in range(KMEANS_ITERATIONS):
        _, assignments, cluster_sizes = np.unique(
            _find_nearest_pivots(sample, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.zeros((len(cluster_sizes), sample.shape[1]))
        np.add.at(centroids, assignments, sample)
        centroids /= cluster_sizes[:, None]
    return centroids
