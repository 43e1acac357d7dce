"""Approximate cosine neighbours through a few Gaussian projections (Sun et al., 2014).

Gaussian projections are 2-stable: the squared distance of two projected unit vectors is their true
squared distance times a chi-square variable. Candidates are therefore verified in the order of
their projected distance, until that distance is implausible for anything nearer than the k-th best.

The top of the kd-tree is fitted on a sample and deals all vectors into cells; tasks grow the rest.
A query searches its own cell first, and then only the cells that the stopping test still allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, exists, lit

from farelake.llm import vectors
from farelake.llm.kd_tree import KdTree
from farelake.llm.vectors import Neighbours, best_of, matrix
from farelake.sources.scratch import Scratch, materialize

_LEAF_SIZE = 64
_VERIFIED_PER_STEP = 256
_ROUTED_PER_STEP = 8
# Covers the rounding error of a squared distance, so that ties are always verified.
_SLACK = 1e-9


@dataclass(frozen=True)
class ProjectionIndex:
    """The shape of the index.

    Each true neighbour is found with a probability of `confidence` at least. The cells are fitted
    on at most `sample_size` vectors, which also bounds their number. A task holds about
    `block_rows` candidates and as many queries at most.
    """

    dimensions: int = 12
    confidence: float = 0.99
    sample_size: int = 16_384
    block_rows: int = 8192
    seed: int = 0


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with the given probability."""

    def cumulative(value: float) -> float:
        shape, half = degrees / 2, value / 2
        powers = (shape + n for n in range(int(value) + 100))
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if cumulative(middle) < probability else (low, middle)
        )
    return high


def _dots(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Summed in the same order for every row, so equal vectors tie exactly wherever they lie."""
    return np.einsum("...j,...j->...", rows, others)


class _Projection:
    """The random directions, and the search that they allow within one block."""

    def __init__(self, index: ProjectionIndex, width: int, k: int) -> None:
        self._directions = np.random.default_rng(index.seed).normal(
            size=(width, index.dimensions)
        )
        self._stretch = chi_square_quantile(index.confidence, index.dimensions)
        self.width, self._k = width, k

    def points(self, rows: np.ndarray) -> np.ndarray:
        return (rows / np.sqrt(_dots(rows, rows))[:, None]) @ self._directions

    def reach(self, cosine: float) -> float:
        """The squared projected distance beyond which a better cosine is implausible."""
        return (2 - 2 * cosine + _SLACK) * self._stretch

    def search(self, queries: pa.Table, candidates: pa.Table) -> Iterator[Neighbours]:
        """Each query's best candidates among those that reach its `floor`."""
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        rows = matrix(candidates["vector"], self.width)
        norms = np.sqrt(_dots(rows, rows))
        tree = KdTree(self.points(rows), _LEAF_SIZE)
        # Single precision rules out most candidates cheaply; the others get their exact cosine.
        rough = (rows / norms[:, None]).astype(np.float32)
        rough_error = (self.width + 4) * float(np.finfo(np.float32).eps)
        asked = matrix(queries["vector"], self.width)
        query_ids = queries["vec_id"].to_pylist()
        floors = queries["floor"].to_pylist()
        for query_id, floor, query, point in zip(
            query_ids, floors, asked, self.points(asked)
        ):
            best_ids = ids[:0]
            best = norms[:0]
            norm = np.sqrt(_dots(query, query))
            rough_query = (query / norm).astype(np.float32)
            for near, distances in tree.nearest_first(point, _VERIFIED_PER_STEP):
                if distances[0] > self.reach(floor):
                    break
                near = near[
                    rough.take(near, axis=0) @ rough_query >= floor - rough_error
                ]
                if len(near):
                    near = near[ids[near] != query_id]
                    cosines = _dots(rows[near], query) / (norms[near] * norm)
                    merged = np.append(best_ids, ids[near]), np.append(best, cosines)
                    best_ids, best = best_of(*merged, self._k)
                    floor = max(floor, best[-1]) if len(best) == self._k else floor
            yield Neighbours(query_id, best_ids, best)


class _Cells:
    """The top of the kd-tree, which deals vectors and queries into groups."""

    def __init__(
        self, projection: _Projection, sample: np.ndarray, sampled_per_cell: int
    ) -> None:
        self._projection = projection
        self._tree = KdTree(projection.points(sample), sampled_per_cell)

    def _points(self, column: pa.Array) -> np.ndarray:
        return self._projection.points(matrix(column, self._projection.width))

    def own(self, rows: DataFrame) -> DataFrame:
        """Add the `group` of the cell that each vector lies in."""

        @arrow_udf("long")
        def own_cell(column: pa.Array) -> pa.Array:
            return pa.array(self._tree.leaves_of(self._points(column)))

        return rows.withColumn("group", own_cell("vector"))

    def others_in_reach(self, queries: DataFrame) -> DataFrame:
        """Each query once for every other `group` that could hold a cosine above its `floor`."""
        place = queries.columns.index("group")

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROUTED_PER_STEP):
                    part = batch.slice(start, _ROUTED_PER_STEP)
                    gaps = np.stack(
                        [*map(self._tree.leaf_distances, self._points(part["vector"]))]
                    )
                    near = gaps <= self._projection.reach(
                        part["floor"].to_numpy()[:, None]
                    )
                    near[np.arange(len(part)), part["group"].to_numpy()] = False
                    rows, cells = near.nonzero()
                    yield part.take(rows).set_column(place, "group", pa.array(cells))

        return queries.mapInArrow(route, queries.schema)


def _directed(rows: DataFrame) -> DataFrame:
    nonzero = vectors.finite_vectors(rows).filter(exists("vector", lambda x: x != 0))
    return vectors.one_per_id(nonzero)


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    index: ProjectionIndex = ProjectionIndex(),
) -> DataFrame:
    """Each query's k nearest candidates found: `query_id`, `rank` from 1, `vec_id` and `score`.

    The score is the exact cosine in double precision, and ties go to the smaller id. A query never
    finds its own id, and gets all candidates if there are at most k.

    Rows with a null id, and vectors that are null, zero, or have a null or non-finite component,
    take no part. A repeated id counts once, with the vector that sorts first. Shorter vectors are
    filled up with zeros. Other columns are ignored, and an empty side gives an empty result.
    """
    with Scratch() as scratch:
        asked = scratch.materialize(_directed(queries))
        indexed = scratch.materialize(
            vectors.without_surplus_copies(_directed(candidates), k)
        )
        n_indexed, width = vectors.extent(indexed)
        projection = _Projection(index, max(width, vectors.extent(asked)[1]), k)
        sample = vectors.sample_matrix(indexed, index.sample_size, projection.width)
        cells = _Cells(
            projection, sample, len(sample) * index.block_rows // max(n_indexed, 1)
        )

        def search(routed: DataFrame) -> DataFrame:
            return vectors.search_in_blocks(
                routed, in_cells, projection.search, pa.float64(), index.block_rows
            )

        in_cells = scratch.materialize(cells.own(indexed))
        scratch.release(indexed)
        at_home = scratch.materialize(cells.own(asked))
        no_floor = lit(-math.inf)
        nearby = search(at_home.withColumn("floor", no_floor))
        nearby = scratch.materialize(vectors.ranked(nearby, k))

        floors = nearby.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), "score"
        )
        floor = coalesce("score", no_floor).alias("floor")
        bounded = at_home.join(floors, "vec_id", "left").select(*at_home.columns, floor)
        farther = search(cells.others_in_reach(bounded))
        return materialize(vectors.ranked(nearby.drop("rank").unionByName(farther), k))
