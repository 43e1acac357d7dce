"""Exact top-k inner products of integer vectors, using a Voronoi kNN join (Lu et al., 2012).

An extra coordinate lifts all candidates onto a sphere, and queries are scaled onto it. The nearest
candidate is then the one with the highest inner product, and the triangle inequality applies.

Both sides are partitioned into the Voronoi cells of sampled pivots. Per-cell statistics bound the
search radius of each cell's queries. Query cells are merged into groups, each candidate is
replicated only to the groups that cannot prune it, and the groups are searched in blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count,
    floor,
    lit,
    transform,
    when,
)

from farelake.llm import vectors
from farelake.llm.vectors import Neighbours, select_top_k, to_matrix
from farelake.operators.keys import first_per_key
from farelake.sources.scratch import Scratch, materialize

# Covers the rounding error of distances on the unit sphere, so that no bound is too tight.
_TOLERANCE = 1e-5
_LARGEST_EXACT_DOUBLE = 2**53
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VoronoiLayout:
    """Partitioning settings for the kNN join. They do not affect the result.

    Broadcast size depends only on `max_pivots` and grows quadratically. `group_queries` is the
    target number of queries per group. A task holds at most about `block_rows` rows of each side.
    """

    max_pivots: int = 512
    group_queries: int = 512
    block_rows: int = 8192


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform(vector, quantize_component)


def _lift_to_unit_sphere(candidates: np.ndarray, radius: float) -> np.ndarray:
    scaled = candidates / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    """Scale to unit length. A zero query stays at the origin, equidistant from all candidates."""
    norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
    return np.column_stack([queries / norms, np.zeros(len(queries))])


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _assign_cells(df: DataFrame, pivots: np.ndarray, to_sphere: Callable) -> DataFrame:
    """Add the `cell` of each vector's nearest pivot and its `distance` from that pivot."""

    @arrow_udf("cell long, distance double")
    def nearest_pivot(column: pa.Array) -> pa.Array:
        distances = _pivot_distances(
            to_sphere(to_matrix(column, pivots.shape[1] - 1)), pivots
        )
        nearest = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(nearest, ["cell", "distance"])

    return df.withColumn("nearest", nearest_pivot("vector")).select(
        *df.columns, "nearest.*"
    )


def _collect_numpy_columns(summary: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in summary.toArrow().columns]


def _compute_pruning_bounds(
    query_radii: np.ndarray, candidates: DataFrame, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return bounds[i, j]: query cell i prunes cell j's candidates closer than this to pivot j.

    The k + 1 candidates nearest to each pivot give each query cell a radius within which all its
    queries have k neighbours besides themselves. Candidates provably outside it are pruned.
    """
    nearest_to_pivot = first_per_key(
        candidates.select("cell", "distance"), ["cell"], ["distance"], k + 1
    )
    cells, distances = _collect_numpy_columns(nearest_to_pivot)
    if len(cells) <= k:
        return np.full_like(pivot_distances, -np.inf)
    search_radii = (
        query_radii
        + np.partition(pivot_distances[:, cells] + distances, k, axis=1)[:, k]
    )
    return pivot_distances - (query_radii + search_radii + _TOLERANCE)[:, None]


def _group_query_cells(
    sizes: np.ndarray, pivot_distances: np.ndarray, group_queries: int
) -> list[list[int]]:
    """Group nearby query cells: pick seeds farthest-first, then greedily grow the smallest group."""
    unassigned = np.flatnonzero(sizes).tolist()
    n_groups = min(math.ceil(sizes.sum() / group_queries), len(unassigned))
    groups: list[list[int]] = []
    while len(groups) < n_groups:
        seed_distances = pivot_distances[
            np.ix_(unassigned, [group[0] for group in groups])
        ]
        groups.append(
            [unassigned.pop(seed_distances.min(axis=1, initial=np.inf).argmax())]
        )
    while unassigned:
        smallest = min(groups, key=lambda group: sizes[group].sum())
        smallest.append(
            unassigned.pop(
                pivot_distances[np.ix_(unassigned, smallest)].sum(axis=1).argmin()
            )
        )
    return groups


def _build_routing_table(
    groups: list[list[int]], pruning_bounds: np.ndarray
) -> pa.Table:
    """Build one row per (cell, group) with its query membership and candidate pruning bound."""
    cells = np.arange(len(pruning_bounds))
    return pa.table(
        {
            "cell": np.tile(cells, len(groups)),
            "group": np.repeat(np.arange(len(groups)), len(cells)),
            "is_member": np.concatenate([np.isin(cells, group) for group in groups]),
            "needed_from": np.concatenate(
                [pruning_bounds[group].min(axis=0) for group in groups]
            ),
        }
    )


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using fast doubles when all sums stay below 2**53."""
    upper_bound = np.abs(queries).sum(axis=1).max() * np.abs(candidates).max(initial=0)
    if upper_bound < _LARGEST_EXACT_DOUBLE:
        return (queries @ candidates.T).astype(np.int64)
    as_integers = np.frompyfunc(int, 1, 1)
    return as_integers(queries) @ as_integers(candidates).T


def _make_search_fn(pruning_bounds: np.ndarray, dim: int, k: int) -> vectors.SearchFn:
    def search_block(queries: pa.Table, candidates: pa.Table) -> Iterator[Neighbours]:
        ids, cells, distances = (
            candidates[c].to_numpy() for c in ("vec_id", "cell", "distance")
        )
        query_ids = queries["vec_id"].to_numpy()
        query_cells = queries["cell"].to_numpy()
        query_matrix, candidate_matrix = (
            to_matrix(side["vector"], dim) for side in (queries, candidates)
        )
        for cell in np.unique(query_cells):
            is_eligible = distances >= pruning_bounds[cell, cells]
            eligible_ids = ids[is_eligible]
            eligible_matrix = candidate_matrix[is_eligible]
            query_indices = np.flatnonzero(query_cells == cell)
            for batch in np.array_split(
                query_indices, math.ceil(len(query_indices) / _QUERY_BATCH_SIZE)
            ):
                for query_id, scores in zip(
                    query_ids[batch],
                    _inner_products(query_matrix[batch], eligible_matrix),
                ):
                    not_self = eligible_ids != query_id
                    top_k = select_top_k(eligible_ids[not_self], scores[not_self], k)
                    yield Neighbours(int(query_id), *top_k)

    return search_block


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    layout: VoronoiLayout = VoronoiLayout(),
) -> DataFrame:
    """Return each query's top-k inner products: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Embeddings are integer arrays, such as those from `quantize`, and scores must fit in a long.
    Ties go to the smaller id. A query never matches its own id, and gets all candidates if there
    are at most k. Zero vectors are included and score 0.

    Rows are dropped if the id is null or the vector is null or has a null component. Ids are
    deduplicated, keeping the vector that sorts first. Shorter vectors are zero-padded. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    spark = queries.sparkSession
    with Scratch() as scratch:
        query_vectors = scratch.materialize(
            vectors.deduplicate_by_id(vectors.finite_vectors(queries))
        )
        deduplicated = vectors.deduplicate_by_id(vectors.finite_vectors(candidates))
        candidate_vectors = scratch.materialize(
            vectors.limit_duplicate_vectors(deduplicated, k)
        )
        (n_queries, query_dim), (n_candidates, dim) = vectors.get_count_and_dimension(
            query_vectors
        ), vectors.get_count_and_dimension(candidate_vectors)
        if not n_queries or not n_candidates:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score long"
            )
        dim = max(dim, query_dim)
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        radius = max(
            math.sqrt(candidate_vectors.agg(F.max(squared_norm)).first()[0]), 1
        )

        n_pivots = min(math.isqrt(n_candidates), layout.max_pivots)
        pivots = _lift_to_unit_sphere(
            vectors.sample_matrix(candidate_vectors, n_pivots, dim), radius
        )
        pivot_distances = _pivot_distances(pivots, pivots)
        query_vectors = scratch.materialize(
            _assign_cells(query_vectors, pivots, _normalize_queries)
        )
        assigned_candidates = scratch.materialize(
            _assign_cells(
                candidate_vectors,
                pivots,
                lambda matrix: _lift_to_unit_sphere(matrix, radius),
            )
        )
        scratch.release(candidate_vectors)

        cells, *cell_stats = _collect_numpy_columns(
            query_vectors.groupBy("cell").agg(count("*"), F.max("distance"))
        )
        sizes, radii = (np.bincount(cells, values, n_pivots) for values in cell_stats)
        pruning_bounds = _compute_pruning_bounds(
            radii, assigned_candidates, pivot_distances, k
        )
        routes = _build_routing_table(
            _group_query_cells(sizes, pivot_distances, layout.group_queries),
            pruning_bounds,
        )

        def route_to_groups(df: DataFrame, condition: Column) -> DataFrame:
            routed = df.join(broadcast(spark.createDataFrame(routes)), "cell").filter(
                condition
            )
            return routed.select(*df.columns, "group")

        matches = vectors.search_in_blocks(
            route_to_groups(query_vectors, col("is_member")),
            route_to_groups(assigned_candidates, col("distance") >= col("needed_from")),
            _make_search_fn(pruning_bounds, dim, k),
            pa.int64(),
            layout.block_rows,
        )
        return materialize(vectors.ranked(matches, k))
