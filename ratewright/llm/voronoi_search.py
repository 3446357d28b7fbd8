"""Exact top-k maximum inner product search, implemented as a Voronoi-partitioned kNN join.

Based on Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). An extra
dimension projects all vectors onto the unit sphere, so that a higher inner product means a shorter distance. Queries
and data are partitioned by nearest pivot. Two statistics per pivot, the distances to its farthest query and to its
nearest data rows, bound the kNN distance of its queries. A data row is replicated only to the groups for which these
bounds cannot prune it. Groups are split into tiles of bounded size, each scored by matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.llm.arrays import to_list_array, lengths_to_offsets, from_list_array
from ratewright.operators.frames import aggregate, project, project_once
from ratewright.session import materialize, temporary_tables
from ratewright.sources.tables import create_small_dataframe

# Exceeds the floating-point error of a distance between points on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 256
# Enough hash buckets to keep collisions among a pivot's nearest rows rare.
_BUCKETS_PER_ID = 4
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "vec_id", "score"), pa.int64())
)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


@dataclass(frozen=True)
class SearchSettings:
    """Tuning options that never affect the result. Pivots are a seeded sample of at most ``max_pivots`` data rows."""

    max_pivots: int = 1024
    tile_queries: int = 1024
    tile_rows: int = 8192
    seed: int = 42


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere. ``longest`` is the maximum norm of the data vectors."""

    dimensions: int
    longest: float

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        values, offsets = from_list_array(vectors)
        matrix = np.zeros((len(vectors), self.dimensions), np.int64)
        matrix[np.arange(self.dimensions) < np.diff(offsets)[:, None]] = values
        return matrix

    def data_points(self, vectors: pa.ListArray) -> np.ndarray:
        points = self.matrix(vectors) / max(self.longest, 1)
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.ListArray) -> np.ndarray:
        points = np.pad(self.matrix(vectors).astype(float), ((0, 0), (0, 1)))
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def quantize(vector: str, scale: float) -> str:
    """Return SQL that maps each vector component x to floor(scale * x), or to null if x is null or not finite."""
    return f"transform({vector}, x -> IF(abs(double(x)) < double('inf'), floor({scale}D * double(x)), NULL))"


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own: bool = False,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need a ``vec_id`` and an integer ``vector`` column. The score is the exact inner product, with ties
    broken by ascending id. With ``exclude_own``, rows that have the query's id are excluded from its results.

    Rows with a null id, vector or vector component are dropped. Shorter vectors, including empty ones, are zero-padded,
    and scores that overflow a long are clamped. Duplicate data rows are ranked separately. Queries are deduplicated by
    id, keeping the minimum vector. The result is empty if either input is empty. Other columns are ignored.
    """
    spark = data.sparkSession
    with temporary_tables(spark, "voronoi-search") as store:
        data = store(_filter_valid_vectors(data))
        queries = store(
            aggregate(_filter_valid_vectors(queries), "vec_id", vector="min(vector)")
        )
        data_stats = aggregate(
            data,
            rows="count(*)",
            dimensions="max(size(vector))",
            longest="sqrt(max(square))",
        ).first()
        query_stats = aggregate(
            queries, rows="count(*)", dimensions="max(size(vector))"
        ).first()
        if not (data_stats.rows and query_stats.rows and k > 0):
            return create_small_dataframe(spark, [], _RESULT_SCHEMA)
        sphere = _SphereProjection(
            max(data_stats.dimensions, query_stats.dimensions), data_stats.longest
        )
        sample = data.orderBy(F.xxhash64(F.lit(settings.seed), "vec_id"))
        sample = sample.limit(
            min(settings.max_pivots, math.isqrt(data_stats.rows))
        ).toArrow()
        pivots = np.unique(
            sphere.data_points(sample["vector"].combine_chunks()), axis=0
        )

        queries = store(_assign_cells(queries, sphere, pivots))
        cells = (
            aggregate(queries, "cell", queries="count(*)", radius="max(distance)")
            .toArrow()
            .sort_by("cell")
        )
        knn_bounds = _compute_knn_distance_bounds(
            data, sphere, pivots[cells["cell"].to_numpy()], k + 1 if exclude_own else k
        )
        groups = _group_cells(
            pivots[cells["cell"].to_numpy()],
            cells["queries"].to_numpy(),
            settings.tile_queries,
        )
        cells = cells.append_column("reach", [knn_bounds]).append_column(
            "group", [groups]
        )

        routed = store(
            project(
                _route_to_groups(data, sphere, pivots, cells),
                "*",
                row_no="monotonically_increasing_id()",
            )
        )
        candidates = _solved(
            _tiles(queries, routed, spark.createDataFrame(cells), settings),
            sphere,
            k,
            exclude_own,
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        ranked = project(
            candidates, "query_id", "vec_id", "score", rank=rank_expr
        ).where(f"rank <= {k}")
        return materialize(ranked.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = project_once(
        vectors, vec_id="bigint(vec_id)", vector="CAST(vector AS array<long>)"
    )
    with_squared_norm = project_once(
        typed, "*", square="aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    )
    return with_squared_norm.where("vec_id IS NOT NULL AND square IS NOT NULL")


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _split_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + rows]
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _assign_cells(
    queries: DataFrame, sphere: _SphereProjection, pivots: np.ndarray
) -> DataFrame:
    """Add each query's Voronoi ``cell`` (the index of its nearest pivot) and its ``distance`` to that pivot."""

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, 4 * _ROWS_PER_BATCH):
            distances = _pairwise_distances(
                sphere.query_points(batch["vector"]), pivots
            )
            yield batch.append_column("cell", distances.argmin(axis=1)).append_column(
                "distance", distances.min(axis=1)
            )

    return queries.mapInArrow(
        assign_nearest_pivot,
        "vec_id long, vector array<long>, cell long, distance double",
    )


def _compute_knn_distance_bounds(
    data: DataFrame, sphere: _SphereProjection, pivots: np.ndarray, ids: int
) -> np.ndarray:
    """Return a radius per pivot that contains at least ``ids`` distinct data ids, or infinity if none is found.

    Ids are hashed into buckets and only the minimum distance per bucket is kept. This keeps each task's partial
    aggregate at a fixed size, regardless of duplicate ids.
    """
    num_buckets = _BUCKETS_PER_ID * ids

    def compute_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = np.full(len(pivots) * num_buckets, np.inf)
        for batch in _split_batches(batches, 4 * _ROWS_PER_BATCH):
            distances = _pairwise_distances(pivots, sphere.data_points(batch["vector"]))
            slots = (
                num_buckets * np.arange(len(pivots))[:, None]
                + batch["id_class"].to_numpy()
            )
            np.minimum.at(minima, slots.ravel(), distances.ravel())
        yield pa.record_batch(
            {"slot": np.arange(len(minima)), "distance": minima}
        ).filter(np.isfinite(minima))

    bucketed = project(
        data, "vector", id_class=f"pmod(xxhash64(vec_id), {num_buckets})"
    )
    by_slot = aggregate(
        bucketed.mapInArrow(compute_minima, "slot long, distance double"),
        "slot",
        distance="min(distance)",
    )
    pivot_distances = project(by_slot, "distance", pivot=f"slot DIV {num_buckets}")
    ranked = project(
        pivot_distances,
        "*",
        place="row_number() OVER (PARTITION BY pivot ORDER BY distance)",
    )
    kth_nearest = ranked.where(f"place = {ids}").toArrow()
    knn_bounds = np.full(len(pivots), np.inf)
    knn_bounds[kth_nearest["pivot"].to_numpy()] = kth_nearest["distance"].to_numpy()
    return knn_bounds


def _group_cells(
    pivots: np.ndarray, queries: np.ndarray, max_queries: int
) -> np.ndarray:
    """Greedily merge neighbouring cells into groups of up to ``max_queries`` queries to reduce data replication."""
    groups = np.full(len(pivots), -1)
    distances = _pairwise_distances(pivots, pivots)
    for seed_cell in np.argsort(-queries):
        if groups[seed_cell] < 0:
            groups[seed_cell] = seed_cell
            neighbours = np.argsort(distances[seed_cell])
            unassigned = neighbours[groups[neighbours] < 0]
            groups[
                unassigned[
                    queries[seed_cell] + np.cumsum(queries[unassigned]) <= max_queries
                ]
            ] = seed_cell
    return groups


def _route_to_groups(
    data: DataFrame, sphere: _SphereProjection, pivots: np.ndarray, cells: pa.Table
) -> DataFrame:
    """Return the data rows that survive pruning, each with the ``groups`` for which it is a candidate.

    A query is within ``radius`` of its pivot, and the pivot has enough data rows within ``reach``, so their sum bounds
    the query's kNN distance. A row is pruned for a cell if that bound is exceeded by its distance to the bounding ball
    of the cell's queries, or to the hyperplane bisecting the row's pivot and the cell's pivot.
    """
    cells = cells.sort_by("group")
    query_cells = cells["cell"].to_numpy()
    radii = cells["radius"].to_numpy()
    bounds = radii + cells["reach"].to_numpy() + _DISTANCE_TOLERANCE
    groups, group_starts = np.unique(cells["group"].to_numpy(), return_index=True)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot_distances = (
            _pairwise_distances(pivots, pivots[query_cells]) + _DISTANCE_TOLERANCE
        )
        for batch in _split_batches(batches, 4 * _ROWS_PER_BATCH):
            distances = _pairwise_distances(sphere.data_points(batch["vector"]), pivots)
            min_dist = distances.min(axis=1, keepdims=True)
            cell_dist = distances[:, query_cells]
            plane_dist = (cell_dist**2 - min_dist**2) / (
                2 * pivot_distances[distances.argmin(axis=1)]
            )
            is_candidate = np.logical_or.reduceat(
                np.maximum(cell_dist - radii, plane_dist) <= bounds,
                group_starts,
                axis=1,
            )
            target_groups = to_list_array(
                groups[np.nonzero(is_candidate)[1]],
                lengths_to_offsets(is_candidate.sum(axis=1)),
            )
            yield batch.append_column("groups", target_groups).filter(
                is_candidate.any(axis=1)
            )

    return data.select("vec_id", "vector").mapInArrow(
        route, "vec_id long, vector array<long>, groups array<long>"
    )


def _tiles(
    queries: DataFrame, routed: DataFrame, cells: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Hash-partition each group's queries and data, and replicate rows to form one tile per pair of partitions."""
    grouped_data = project(
        routed, "row_no", "vec_id", "vector", group="explode(groups)"
    )
    query_parts = aggregate(
        cells, "group", query_parts=f"int(ceil(sum(queries) / {settings.tile_queries}))"
    )
    data_parts = aggregate(
        grouped_data, "group", data_parts=f"int(ceil(count(*) / {settings.tile_rows}))"
    )
    # Both broadcast tables have at most one row per pivot.
    part_counts = F.broadcast(materialize(query_parts.join(data_parts, "group")))
    grouped_queries = queries.join(F.broadcast(cells.select("cell", "group")), "cell")

    def assign_tiles(
        rows: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        tile_keys = {
            f"{side}_part": f"pmod(hash({id_col}), {side}_parts)",
            f"{other_side}_part": f"explode(sequence(0, {other_side}_parts - 1))",
        }
        return project(
            rows.join(part_counts, "group"),
            "group",
            "vec_id",
            "vector",
            is_query=str(side == "query"),
            **tile_keys,
        )

    return assign_tiles(grouped_queries, "vec_id", "query", "data").unionByName(
        assign_tiles(grouped_data, "row_no", "data", "query")
    )


def _solved(
    tiles: DataFrame, sphere: _SphereProjection, k: int, exclude_own: bool
) -> DataFrame:
    """Return the top ``k`` candidates for each query within each of its tiles."""
    excluded_score = np.iinfo(np.int64).min

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        if is_query.all() or not is_query.any():
            return _CANDIDATE_SCHEMA.empty_table()
        data = tile.filter(~is_query).sort_by("vec_id")
        ids = data["vec_id"].to_numpy()
        vectors = sphere.matrix(data["vector"].combine_chunks()).T
        results = []
        for queries in tile.filter(is_query).to_batches(_ROWS_PER_BATCH):
            query_ids = queries["vec_id"].to_numpy()
            scores = _exact_inner_products(
                sphere.matrix(queries["vector"]), vectors, sphere.longest
            )
            if exclude_own:
                scores[query_ids[:, None] == ids] = excluded_score
            rows, columns = np.nonzero(
                _top_k_mask(scores, k) & (scores != excluded_score)
            )
            results.append(
                pa.table(
                    [query_ids[rows], ids[columns], scores[rows, columns]],
                    schema=_CANDIDATE_SCHEMA,
                )
            )
        return pa.concat_tables(results)

    by_tile = tiles.groupBy("group", "query_part", "data_part")
    return by_tile.applyInArrow(search_tile, from_arrow_schema(_CANDIDATE_SCHEMA))


def _exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, longest: float
) -> np.ndarray:
    """Compute the exact matrix product, using much faster floats when every score fits their 53-bit precision."""
    if np.linalg.norm(queries.astype(float), axis=1).max(initial=0) * longest < 2**52:
        return (queries.astype(float) @ vectors.astype(float)).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object))
        .clip(1 - 2**63, 2**63 - 1)
        .astype(np.int64)
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
    )
