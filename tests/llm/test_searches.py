import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from farelake.llm import queries, statements, vectors
from farelake.llm.approximate_search import (
    ProjectionIndex,
    approximate_neighbours,
    chi_square_quantile,
)
from farelake.llm.exact_search import VoronoiLayout, quantize, top_inner_products
from farelake.llm.kd_tree import KdTree
from tests.llm.support import make_embeddings_df, stored_rows, add_conflicting_columns
from tests.support import assert_same_rows, values

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
]
INVALID_VECTORS.append((None, [1.0, 1.0]))


def brute_force_top_k(embeddings, query_stride, k):
    """Return the top-k neighbours by inner product for each query, using row indices as IDs."""
    top_k = []
    for query_id in range(0, len(embeddings), query_stride):
        scores = (embeddings * embeddings[query_id]).sum(axis=1)
        neighbour_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        top_k += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(neighbour_ids, 1)
        ]
    return top_k


def l2_normalize(embeddings):
    return embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)


def make_clustered_vectors(n, dim):
    """Generate vectors in 12 tight clusters, with a third of them duplicating a single vector."""
    rng = np.random.default_rng(3)
    embeddings = l2_normalize(rng.normal(size=(12, dim)))[rng.integers(12, size=n)]
    embeddings += rng.normal(size=(n, dim)) * 0.01
    embeddings[::3] = embeddings[0]
    return embeddings


def assert_good_recall(actual, embeddings, query_stride):
    expected = brute_force_top_k(l2_normalize(embeddings), query_stride, 5)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(*l2_normalize(embeddings[[query_id, neighbour_id]])), abs=1e-14
        )


@pytest.fixture
def rows_sent(monkeypatch):
    """Record the query and candidate row counts passed to each `search_in_blocks` call."""
    row_counts = []
    search_in_blocks = vectors.search_in_blocks

    def search_spy(queries_df, candidates_df, *args):
        row_counts.append((queries_df.count(), candidates_df.count()))
        return search_in_blocks(queries_df, candidates_df, *args)

    monkeypatch.setattr(vectors, "search_in_blocks", search_spy)
    return row_counts


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).normal(size=(1000, 3)).round(1)
    tree = KdTree(points, 8)
    query_point = np.array([0.3, -0.2, 4.0])
    indices, distances = map(np.concatenate, zip(*tree.nearest_first(query_point, 50)))
    assert sorted(indices) == list(range(1000)) and (np.diff(distances) >= 0).all()
    assert distances == pytest.approx(
        ((points[indices] - query_point) ** 2).sum(axis=1)
    )
    assert tree.leaf_distances(query_point)[tree.leaves_of(query_point[None])] == 0


def test_approximate_search_probes_few_cells_on_clustered_data(spark, rows_sent):
    embeddings = make_clustered_vectors(3000, 16)
    df = make_embeddings_df(spark, enumerate(embeddings.tolist()))
    index = ProjectionIndex(sample_size=500, block_rows=100)
    actual = values(approximate_neighbours(df.filter("vec_id % 20 = 0"), df, 5, index))
    assert_good_recall(actual, embeddings, 20)
    assert [
        neighbour_id for query_id, _, neighbour_id, _ in actual if query_id == 60
    ] == [0, 3, 6, 9, 12]
    assert sum(query_count for query_count, _ in rows_sent) < 150 * 32 / 3


def test_approximate_search_handles_edge_cases(spark):
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [4.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    df = add_conflicting_columns(
        make_embeddings_df(spark, [*rows, (5, [0.0, -0.0]), (6, []), *INVALID_VECTORS])
    )
    actual = values(approximate_neighbours(df, df, 5))
    assert (
        actual[:3] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -1.0)]
        and len(actual) == 12
    )
    empty_df = make_embeddings_df(spark, [])
    assert approximate_neighbours(df, empty_df, 5).count() == 0
    assert approximate_neighbours(empty_df, empty_df, 5).count() == 0


def test_cosine_neighbours_query_reaches_90_percent_recall(spark, data_dir):
    ids, embeddings = zip(
        *sorted(stored_rows(data_dir, "embeddings", "vec_id", "embedding"))
    )
    assert ids == tuple(range(len(ids)))
    assert_good_recall(
        values(queries.cosine_neighbours(spark, data_dir)), np.array(embeddings), 50
    )


def test_exact_search_replicates_few_candidates_on_clustered_data(spark, rows_sent):
    embeddings = np.floor(l2_normalize(make_clustered_vectors(3000, 8)) * 256).astype(
        int
    )
    df = make_embeddings_df(spark, enumerate(embeddings.tolist()), "long")
    layout = VoronoiLayout(group_queries=15, block_rows=40)
    neighbours_df = top_inner_products(df.filter("vec_id % 20 = 0"), df, 5, layout)
    assert values(neighbours_df) == brute_force_top_k(embeddings, 20, 5)
    assert rows_sent[0][1] < 2000 * 10 / 3


def test_exact_search_with_many_ties_zero_vectors_and_unequal_norms(spark):
    embeddings = np.random.default_rng(1).integers(-3, 4, size=(400, 2))
    df = make_embeddings_df(spark, enumerate(embeddings.tolist()), "long")
    neighbours_df = top_inner_products(df, df, 5, VoronoiLayout(group_queries=20))
    assert values(neighbours_df) == brute_force_top_k(embeddings, 1, 5)


def test_exact_search_handles_edge_cases(spark):
    int32_max = 2**31 - 1
    rows = [
        (1, [int32_max, 0.5]),
        (2, [int32_max, 0.0]),
        (3, [-0.5]),
        (3, [-0.5]),
        *INVALID_VECTORS,
    ]
    df = add_conflicting_columns(make_embeddings_df(spark, rows))
    df = df.withColumn("embedding", quantize(col("embedding"), 1))
    actual = values(top_inner_products(df, df, 5))
    assert (
        actual[:2] == [(1, 1, 2, int32_max**2), (1, 2, 3, -int32_max)]
        and len(actual) == 6
    )
    assert top_inner_products(df, make_embeddings_df(spark, [], "long"), 5).count() == 0


def test_inner_product_neighbours_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(statements.INNER_PRODUCT_NEIGHBOURS).to_arrow_table()
    assert_same_rows(
        queries.inner_product_neighbours(spark, data_dir).toArrow(), expected
    )
