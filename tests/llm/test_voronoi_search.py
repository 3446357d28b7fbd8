import duckdb
import numpy as np

from ratewright.llm import voronoi_search
from ratewright.llm.queries import nearest_embeddings
from ratewright.llm.queries_sql import NEAREST_EMBEDDINGS
from ratewright.llm.voronoi_search import SearchSettings, quantize, top_inner_products
from tests.llm.samples import CONFLICTING_COLUMNS, sort_rows

SMALL_TILES = SearchSettings(tile_queries=8, tile_rows=100)


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def brute_force_top_k(queries, data, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in data
            if id_ != query_id
        )
        results += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scores[:k], 1)
        ]
    return sort_rows(results)


def run_search(spark, queries, data, k, settings=SMALL_TILES):
    return sort_rows(
        top_inner_products(
            create_vectors_df(spark, queries),
            create_vectors_df(spark, data),
            k,
            True,
            settings,
        ).collect()
    )


def test_nearest_embeddings_match_reference_sql(spark, delivered):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{delivered}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(NEAREST_EMBEDDINGS).fetchall()
    assert expected and sort_rows(
        nearest_embeddings(spark, delivered).collect()
    ) == sort_rows(expected)


def test_pruning_clustered_data_preserves_exact_results(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 6))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    data = list(
        enumerate(
            (centres[rng.integers(20, size=3000)] + rng.normal(0, 15, (3000, 6)))
            .astype(int)
            .tolist()
        )
    )
    original_tiles = voronoi_search._tiles
    routed_fractions = []

    def tiles_spy(queries, routed, cells, settings):
        routed_count = routed.selectExpr("sum(size(groups))").first()[0]
        routed_fractions.append(
            routed_count / len(data) / cells.select("group").distinct().count()
        )
        return original_tiles(queries, routed, cells, settings)

    monkeypatch.setattr(voronoi_search, "_tiles", tiles_spy)
    assert run_search(spark, data[::15], data, 5) == brute_force_top_k(
        data[::15], data, 5
    )
    assert routed_fractions[0] < 0.5


def test_handles_ties_skew_and_invalid_rows(spark):
    data = list(enumerate(np.random.default_rng(2).integers(-2, 3, (400, 3)).tolist()))
    data += [(500 + n, [2, 2, 2]) for n in range(300)] + [
        (900, [0, 0, 0]),
        (901, []),
        (902, [3]),
        (903, [1, 1, 1, 9]),
    ]
    data += [(904, [3, 3, 3])] * 30 + [(905, [2**40, 0, 0])]
    queries = [*data[:400:20], *data[400:440], *data[700:705]]
    invalid_rows = [(None, [9, 9, 9]), (950, None), (951, [9, None, 9])]
    assert run_search(
        spark, queries * 2 + invalid_rows, data + invalid_rows, 7
    ) == brute_force_top_k(queries, data, 7)


def test_heavily_duplicated_row_is_distributed_across_tiles(spark, monkeypatch):
    data = [
        *enumerate(np.random.default_rng(3).integers(-9, 10, (600, 4)).tolist()),
        *[(600, [9, 9, 9, 9])] * 600,
    ]
    original_solver = voronoi_search._solved
    tile_sizes = []

    def solver_spy(tiles, *args):
        tile_counts_df = (
            tiles.filter("NOT is_query")
            .groupBy("group", "query_part", "data_part")
            .count()
        )
        tile_sizes.extend(tile["count"] for tile in tile_counts_df.collect())
        return original_solver(tiles, *args)

    monkeypatch.setattr(voronoi_search, "_solved", solver_spy)
    assert run_search(spark, data[:601:50], data, 5) == brute_force_top_k(
        data[:601:50], data, 5
    )
    assert max(tile_sizes) < 2 * SMALL_TILES.tile_rows


def test_scores_beyond_float_precision_fewer_rows_than_k_and_one_sided_tiles(spark):
    data = [(n, [2**30 + n, 2**30 - 1]) for n in range(4)]
    assert run_search(
        spark, data, data, 10, SearchSettings(tile_queries=1, tile_rows=1)
    ) == brute_force_top_k(data, data, 10)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    array_expr = "array(-0.01F, 0.999F, float('nan'), float('-inf'), NULL)"
    assert spark.sql(f"SELECT {quantize(array_expr, 64)}").first()[0] == [
        -1,
        63,
        None,
        None,
        None,
    ]


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    rows = [(1, [1])]
    assert (
        run_search(spark, [], rows, 3)
        == run_search(spark, rows, [], 3)
        == run_search(spark, rows, rows, 3)
        == []
    )
