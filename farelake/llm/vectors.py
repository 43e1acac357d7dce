"""What the nearest-neighbour searches share: clean vectors, bounded tasks and the final ranking."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.sampling import hash_sample
from farelake.operators.keys import first_per_key


class Neighbours(NamedTuple):
    """The best candidates that one task has found for one query."""

    query_id: int
    vec_ids: np.ndarray
    scores: np.ndarray


# Finds the neighbours of a block of queries within a block of candidates.
Search = Callable[[pa.Table, pa.Table], Iterable[Neighbours]]


def finite_vectors(rows: DataFrame) -> DataFrame:
    """The `vec_id` and `vector` of each row that has an id and only finite components."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    usable = rows.where(col("vec_id").isNotNull() & is_finite)
    return usable.select(col("vec_id").cast("long"), col("embedding").alias("vector"))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """Of rows with one id, keep the one whose vector sorts first."""
    return first_per_key(vectors, ["vec_id"], ["vector"])


def without_surplus_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids of each vector. Ties go to them, so no other can be returned."""
    return first_per_key(vectors, ["vector"], ["vec_id"], k + 1)


def extent(vectors: DataFrame) -> tuple[int, int]:
    """How many vectors there are, and the length of the longest, or 1 at least."""
    return tuple(
        vectors.agg(count("*"), greatest(F.max(F.size("vector")), lit(1))).first()
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles. Shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return rows


def sample_matrix(vectors: DataFrame, size: int, width: int) -> np.ndarray:
    """At most `size` vectors, chosen by a hash of their id."""
    return matrix(hash_sample(vectors, "vec_id", size).toArrow()["vector"], width)


def best_of(
    vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids with the k highest scores and those scores, best first, ties to the smaller id."""
    if len(scores) > k:
        contending = scores >= np.partition(scores, -k)[-k]
        vec_ids = vec_ids[contending]
        scores = scores[contending]
    order = np.lexsort((vec_ids, -scores))[:k]
    return vec_ids[order], scores[order]


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search: Search,
    score_type: pa.DataType,
    block_rows: int,
) -> DataFrame:
    """Let `search` meet the queries and the candidates of each `group`, a block of each at a time.

    There must be a bounded number of groups, since their sizes are broadcast. However large a group
    is, hashes of the ids deal both its sides into blocks of about `block_rows` rows at most.
    """
    found = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def run(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        rows = []
        if query_block.num_rows and candidate_block.num_rows:
            for query_id, vec_ids, scores in search(query_block, candidate_block):
                rows += [
                    (query_id, *pair) for pair in zip(vec_ids.tolist(), scores.tolist())
                ]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(found)))

    def n_blocks(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("group").agg(
            ceil(count("*") / block_rows).alias(f"{side}_blocks")
        )

    sizes = (
        n_blocks(queries, "query")
        .join(n_blocks(candidates, "candidate"), "group")
        .toArrow()
    )

    def dealt(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        sized = rows.join(broadcast(rows.sparkSession.createDataFrame(sizes)), "group")
        own = pmod(xxhash64(lit(side), "vec_id"), col(f"{side}_blocks"))
        all_others = explode(sequence(lit(0), col(f"{other_side}_blocks") - 1))
        blocks = sized.select(
            *rows.columns, own.alias(side), all_others.alias(other_side)
        )
        return blocks.groupBy("group", "query", "candidate")

    met = dealt(queries, "query", "candidate").cogroup(
        dealt(candidates, "candidate", "query")
    )
    return met.applyInArrow(run, from_arrow_schema(found))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """Each query's k highest scores as `query_id`, `rank`, `vec_id` and `score`."""
    best_first = [desc("score"), "vec_id"]
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(*best_first))
        .alias("rank")
    )
    best = first_per_key(found, ["query_id"], best_first, k)
    return best.select("query_id", rank, "vec_id", "score")
