"""Exact top-k inner product search over an index keyed by pivot and distance.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., 2005),
which partitions the vectors around a pivot into annuli. By the triangle inequality, the distance
from a query to any vector in an annulus is at least the difference between their distances to the
pivot. This gives an upper bound on the inner product.

A query first searches its home annulus, the one it falls into. Its k-th best score there becomes
its pruning threshold (``floor``), and annuli whose upper bound is below the threshold are skipped.
Each task scans thinner annuli in descending order of upper bound, raises the threshold as it goes,
and stops at the first bound below it. Neither vectors nor queries are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    chunked_udf,
    segments_to_lists,
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
)
from tillwatch.llm.sampling import bounded_sample
from tillwatch.llm.steps import MaterializeFn, stored_steps
from tillwatch.operators.partitioning import repartition_by_keys
from tillwatch.session import as_table

NO_SCORE = np.iinfo(np.int64).min
MAX_SQUARED_NORM = 2.0**62
ROWS_PER_BLOCK = 256
QUERIES_PER_BLOCK = 8192


@dataclass(frozen=True)
class IndexLayout:
    """The pivots and the key boundaries between consecutive annuli."""

    pivots: np.ndarray
    edges: np.ndarray

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's key (integer part: nearest pivot) and its distance to that pivot."""
        distances = _compute_pivot_distances(vectors, self.pivots)
        min_distances = distances.min(axis=1)
        return distances.argmin(axis=1) + np.log2(1 + min_distances) / 64, min_distances

    def annulus_of(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, keys, side="right") - 1

    def pivot_of(self, annuli: np.ndarray | int) -> np.ndarray:
        return self.edges[annuli].astype(np.int64)


@dataclass(frozen=True)
class PivotIndex:
    """The indexed ``rows`` and a table of the non-empty ``annuli`` with their extents."""

    layout: IndexLayout
    rows: DataFrame
    annuli: pa.Table


def quantize(embedding: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if it is non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    n_pivots: int = 32,
    sample_rows: int = 10_000,
    rows_per_annulus: int = 8192,
) -> PivotIndex:
    """Build an index over the valid rows of a DataFrame of integer vectors.

    Pivots (by k-means) and annuli are fitted on at most ``sample_rows`` rows and affect only
    performance. The driver collects only that sample and one row per annulus, of which there are at
    most ``sample_rows`` plus one per pivot. An oversized annulus, such as one with many identical
    vectors, is searched in several parts.

    Rows with a null id, vector or component are excluded, as are vectors whose norm is large enough
    to overflow a score. Vectors with fewer dimensions are treated as zero-padded, so an empty
    vector scores 0.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    n_rows, n_dims = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = bounded_sample(valid_vectors, sample_rows, n_rows).toArrow()
    points = _to_matrix(sample["vector"].combine_chunks(), n_dims or 1).astype(float)
    layout = _fit_layout(
        points, n_pivots, len(points) * rows_per_annulus // max(n_rows, 1)
    )

    def assign_annuli(chunk: pa.Array) -> pa.Array:
        keys, distances = layout.locate(_to_matrix(chunk, layout.pivots.shape[1]))
        return pa.StructArray.from_arrays(
            [layout.annulus_of(keys), distances], ["annulus", "distance"]
        )

    key = chunked_udf(assign_annuli, "struct<annulus: long, distance: double>")(
        "vector"
    ).alias("key")
    rows = valid_vectors.select("*", key).select(
        "id", "vector", "squared_norm", "key.*"
    )
    rows = as_table(rows.withColumn("serial", F.monotonically_increasing_id()))
    annuli = rows.groupBy("annulus").agg(
        F.ceil(F.count("*") / (2 * rows_per_annulus)).alias("n_parts"),
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("squared_norm").alias("squared_norm"),
    )
    return PivotIndex(layout, rows, annuli.toArrow().sort_by("annulus"))


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return up to ``k`` top rows per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, and ties go to the smaller id. With ``skip_own_id``, rows with the query's id
    are excluded. Neither indexed rows nor queries are deduplicated. Queries that
    :func:`build_index` would exclude as invalid return no rows.
    """
    layout, annuli = index.layout, index.annuli
    annulus_ids = annuli["annulus"].to_numpy()
    n_parts = annuli["n_parts"].to_numpy()
    n_dims = layout.pivots.shape[1]

    def find_home_annuli(chunk: pa.Array) -> pa.Array:
        query_annuli = layout.annulus_of(layout.locate(_to_matrix(chunk, n_dims))[0])
        return pa.array(
            np.append(annulus_ids, -1)[np.searchsorted(annulus_ids[:-1], query_annuli)]
        )

    def add_candidate_annuli(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extents = [
            annuli[name].to_numpy() for name in ("inner", "outer", "squared_norm")
        ]
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BLOCK):
                block = batch.slice(start, ROWS_PER_BLOCK)
                vectors = _to_matrix(block["vector"], n_dims)
                distances = _compute_pivot_distances(vectors, layout.pivots)[
                    :, layout.pivot_of(annulus_ids)
                ]
                bounds = _compute_score_bounds(vectors, distances, *extents)
                is_scanned = (block["home"].to_numpy()[:, None] == annulus_ids) & (
                    n_parts == 1
                )
                needs_scan = (
                    bounds >= block["floor"].to_numpy()[:, None]
                ) & ~is_scanned
                candidate_annuli = segments_to_lists(
                    annulus_ids[np.nonzero(needs_scan)[1]],
                    lengths_to_offsets(needs_scan.sum(axis=1)),
                )
                yield block.append_column("visits", candidate_annuli)

    valid_queries = _filter_valid_vectors(queries, id_column, vector_column).select(
        "id",
        "vector",
        F.monotonically_increasing_id().alias("query"),
        chunked_udf(find_home_annuli, "long")("vector").alias("home"),
    )
    scanner = _AnnulusScanner(index, k, skip_own_id)
    with stored_steps(queries.sparkSession) as store:
        valid_queries = store(valid_queries)
        home_queries = valid_queries.withColumns(
            {"floor": F.lit(NO_SCORE), "visits": F.array("home")}
        )
        home_hits = store(scanner.hits(home_queries, store, at_home=True))

        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        with_threshold = valid_queries.join(
            home_hits.groupBy("query").agg(kth_score), "query", "left"
        )
        with_threshold = with_threshold.withColumn(
            "floor", F.coalesce("floor", F.lit(NO_SCORE))
        )
        routed_queries = with_threshold.mapInArrow(
            add_candidate_annuli, f"{with_threshold.schema.toDDL()}, visits array<long>"
        )
        remaining_hits = scanner.hits(store(routed_queries), store, at_home=False)

        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = home_hits.union(remaining_hits).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return as_table(
            ranked.where(F.col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


@dataclass(frozen=True)
class _AnnulusScanner:
    index: PivotIndex
    k: int
    skip_own_id: bool

    def hits(
        self, queries: DataFrame, store: MaterializeFn, at_home: bool
    ) -> DataFrame:
        """Return the top-scoring rows from the annuli listed in each query's ``visits``.

        Scans only the query's home part if ``at_home`` is set, and all other parts otherwise. Each
        cogroup pairs one part of an annulus with one block of the queries that probe it.
        """
        probes = queries.withColumn("annulus", F.explode("visits")).drop("visits")
        n_blocks = F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("n_blocks")
        part_counts = queries.sparkSession.createDataFrame(
            self.index.annuli.select([0, 1])
        )
        bucket_counts = F.broadcast(
            store(probes.groupBy("annulus").agg(n_blocks).join(part_counts, "annulus"))
        )

        def hash_to_bucket(count_column: str, key_column: str) -> Column:
            return F.pmod(F.xxhash64(key_column, F.lit(count_column)), count_column)

        def explode_buckets(count_column: str) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1))

        home_part = hash_to_bucket("n_parts", "query")
        is_home = (F.col("annulus") == F.col("home")) & (F.col("part") == home_part)
        probes = (
            probes.join(bucket_counts, "annulus")
            .withColumn("block", hash_to_bucket("n_blocks", "query"))
            .withColumn("part", explode_buckets("n_parts"))
            .where(is_home == at_home)
        )
        rows = (
            self.index.rows.join(
                bucket_counts.toDF("annulus", "blocks", "parts"), "annulus"
            )
            .withColumn("block", explode_buckets("blocks"))
            .withColumn("part", hash_to_bucket("parts", "serial"))
        )
        layout = self.index.layout
        k = self.k
        skip_own_id = self.skip_own_id

        def search_group(key: tuple, probes: pa.Table, rows: pa.Table) -> pa.Table:
            pivot = layout.pivots[layout.pivot_of(key[0].as_py())]
            return _search_rows(probes, rows, pivot, k, skip_own_id)

        group_keys = ("annulus", "part", "block")
        return (
            repartition_by_keys(probes, *group_keys)
            .groupBy(*group_keys)
            .cogroup(repartition_by_keys(rows, *group_keys).groupBy(*group_keys))
            .applyInArrow(
                search_group, "query long, query_id long, vec_id long, score long"
            )
        )


def _search_rows(
    queries: pa.Table, rows: pa.Table, pivot: np.ndarray, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` of ``rows`` that score at least its ``floor`` threshold."""
    ids, radii, squared_norms = (
        rows[name].to_numpy() for name in ("id", "distance", "squared_norm")
    )
    query_ids = queries["id"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    vectors, query_vectors = (
        _to_matrix(t["vector"].combine_chunks(), len(pivot)) for t in (rows, queries)
    )
    radius_order = np.argsort(radii)
    annuli = [
        radius_order[i : i + ROWS_PER_BLOCK] for i in range(0, len(ids), ROWS_PER_BLOCK)
    ]
    extents = np.array(
        [(radii[a[0]], radii[a[-1]], squared_norms[a].max()) for a in annuli]
    )
    annuli = [row_indices[np.argsort(ids[row_indices])] for row_indices in annuli]
    bounds = _compute_score_bounds(
        query_vectors,
        _compute_pivot_distances(query_vectors, pivot[None]),
        *extents.reshape(-1, 3).T,
    )

    top_scores = np.full((len(query_vectors), k), NO_SCORE)
    hits = [np.empty((3, 0), np.int64)]
    for next_annuli in np.argsort(-bounds, axis=1).T:
        is_active = bounds[np.arange(len(query_vectors)), next_annuli] >= thresholds
        for annulus in np.unique(next_annuli[is_active]):
            query_indices, row_indices = (
                np.flatnonzero(is_active & (next_annuli == annulus)),
                annuli[annulus],
            )
            scores = _inner_products(query_vectors[query_indices], vectors[row_indices])
            if skip_own_id:
                scores[query_ids[query_indices, None] == ids[row_indices]] = NO_SCORE
            top_scores[query_indices] = np.partition(
                np.hstack([top_scores[query_indices], scores]), -k
            )[:, -k:]
            thresholds[query_indices] = np.maximum(
                thresholds[query_indices], top_scores[query_indices].min(axis=1)
            )
            query_pos, row_pos = np.nonzero(
                scores >= np.maximum(thresholds[query_indices, None], NO_SCORE + 1)
            )
            candidates = np.stack(
                [
                    query_indices[query_pos],
                    ids[row_indices[row_pos]],
                    scores[query_pos, row_pos],
                ]
            )
            hits.append(_select_top_k(candidates, k))

    query_pos, vec_id, score = _select_top_k(np.hstack(hits), k)
    columns = [queries["query"].take(query_pos), query_ids[query_pos], vec_id, score]
    return pa.table(columns, ["query", "query_id", "vec_id", "score"])


def _select_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    """Select each query's top ``k`` hits from a (3, n) array of queries, ids and scores."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]


def _compute_score_bounds(
    queries: np.ndarray,
    distances: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    squared_norm: np.ndarray,
) -> np.ndarray:
    """Compute score upper bounds per query and annulus, from 2 q.x = |q|^2 + |x|^2 - |q - x|^2."""
    min_distance = np.maximum(
        0, np.maximum(distances - outer_radius, inner_radius - distances)
    )
    squared_norm_sums = (
        np.square(queries, dtype=float).sum(axis=1, keepdims=True) + squared_norm
    )
    rounding_margin = 1e-5 * (squared_norm_sums + distances**2 + outer_radius**2)
    return (squared_norm_sums - min_distance**2) / 2 + rounding_margin


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster floating point when it cannot round."""
    max_product = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    dtype = float if max_product < 2**53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def _compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    points = vectors.astype(float)
    squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * points @ pivots.T, 0))


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``n_dims`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=n_dims)), np.int64)
    matrix[get_segment_ids(offsets), get_segment_positions(offsets)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :n_dims]


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.withColumn("squared_norm", squared_norm).where(
        F.col("id").isNotNull() & (F.col("squared_norm") < MAX_SQUARED_NORM)
    )


def _fit_layout(
    points: np.ndarray, n_pivots: int, points_per_annulus: int
) -> IndexLayout:
    """Fit pivots with ten k-means iterations, then split their points into equal-count annuli."""
    pivots = points[:n_pivots].copy() if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(10):
        assignments = _compute_pivot_distances(points, pivots).argmin(axis=1)
        for pivot in np.unique(assignments):
            pivots[pivot] = points[assignments == pivot].mean(axis=0)

    pivot_edges = np.arange(len(pivots), dtype=float)
    keys = np.sort(IndexLayout(pivots, pivot_edges).locate(points)[0])
    ranks = np.arange(len(keys)) - np.searchsorted(keys, np.floor(keys))
    split_keys = keys[(ranks > 0) & (ranks % max(points_per_annulus, 1) == 0)]
    return IndexLayout(pivots, np.union1d(pivot_edges, split_keys))
