"""Deduplicate lines across documents, such as menus, footers and quoted passages.

Only line hashes are sorted. They are range-partitioned by hash, document and position, so a very
common line is spread across tasks instead of causing skew. Each task streams through its partition
and takes a line's first document from the first row of each run of equal hashes. Only a compressed
bitmap of the lines to keep is joined back to the documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    map_from_entries,
    map_values,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from farelake.llm.documents import (
    ROW_KEY,
    join_by_row_key,
    unique_column_name,
    lower_ascii,
    eval_once,
    row_key,
    text_or_empty,
    wide_hash,
)
from farelake.sources.scratch import Scratch, materialize

_WHITESPACE = " \t\n\v\f\r"
_WORD_BITS = 64
_ALL_KEPT = -1
_HASH_COLUMNS = ["high", "low"]


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    # Map short lines to null so that the remaining lines keep their positions.
    def hash_line(line: Column) -> Column:
        digest = eval_once(lower_ascii(line), lambda key: struct(*wide_hash(key)))
        return when(length(line) >= min_length, digest)

    stripped = transform(_split_lines(), lambda line: btrim(line, lit(_WHITESPACE)))
    hashes = docs.select(*row_key(), transform(stripped, hash_line).alias("hashes"))
    lines = hashes.select(
        *ROW_KEY, posexplode_outer("hashes").alias("position", "hash")
    )
    return lines.filter(col("hash").isNotNull()).select("hash.*", *ROW_KEY, "position")


def _find_duplicate_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the confirmed and potential duplicate lines in one sorted range partition.

    A line is flagged as `repeat` if an earlier document in the partition contains it. The first
    and last runs of equal hashes may cross partition boundaries, so the lines from their first
    documents are emitted as well.
    """
    prev_hash = prev_first_doc = None
    pending_batches: list[pa.RecordBatch] = []
    n_runs = 0
    for batch in batches:
        high, low, doc = (batch[name].to_numpy() for name in (*_HASH_COLUMNS, "doc"))
        hash_changed = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        is_run_start = np.append((high[0], low[0]) != prev_hash, hash_changed)
        run_id = np.cumsum(is_run_start)
        first_docs = np.append(prev_first_doc or 0, doc[is_run_start])[run_id]
        is_duplicate = doc != first_docs
        batch = batch.append_column("repeat", pa.array(is_duplicate))
        in_first_run = n_runs + run_id == 1
        yield batch.filter(is_duplicate | in_first_run)
        last_run_rows = batch.filter(
            ~is_duplicate & ~in_first_run & (run_id == run_id[-1])
        )
        pending_batches = (
            [last_run_rows] if run_id[-1] else [*pending_batches, last_run_rows]
        )
        prev_hash = (high[-1], low[-1])
        prev_first_doc = first_docs[-1]
        n_runs = n_runs + run_id[-1]
    yield from pending_batches


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return the `ROW_KEY` and `keep` bitmap of each document with at least one line to drop.

    Bit b of word w represents line 64 * w + b. The bitmap is stored as a sparse map from w to the
    word, omitting words whose lines are all kept.
    """
    sort_keys = [*_HASH_COLUMNS, "doc", "position"]
    with Scratch() as scratch:
        # Materialize first, or sampling the range boundaries would hash all texts a second time.
        hashes = scratch.materialize(_line_hashes(docs, min_length))
        partitioned = hashes.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = hashes.withColumn("repeat", lit(True)).schema
        candidates = scratch.materialize(
            partitioned.mapInArrow(_find_duplicate_candidates, schema)
        )

        boundary_rows = candidates.filter(~col("repeat"))
        first_docs = boundary_rows.groupBy(*_HASH_COLUMNS).agg(
            F.min("doc").alias("owner")
        )
        boundary_dups = boundary_rows.join(first_docs, _HASH_COLUMNS).filter(
            col("doc") != col("owner")
        )
        duplicates = candidates.filter("repeat").unionByName(
            boundary_dups.drop("owner")
        )

        bit = expr(f"shiftleft(1L, position % {_WORD_BITS})")
        words = duplicates.groupBy(
            *ROW_KEY, _bitmap_word_index(col("position")).alias("word")
        ).agg(bitwise_not(bit_or(bit)).alias("bits"))
        bitmap = map_from_entries(sort_array(collect_list(struct("word", "bits"))))
        return materialize(words.groupBy(*ROW_KEY).agg(bitmap.alias("keep")))


def _bitmap_word_index(position: Column) -> Column:
    return (position / _WORD_BITS).cast("int")


def _apply_keep_bitmap(lines: Column, bitmap: Column) -> Column:
    def filter_lines(words: Column) -> Column:
        return F.filter(
            lines,
            lambda _, i: bit_get(words[_bitmap_word_index(i)], i % _WORD_BITS) == 1,
        )

    indices = sequence(lit(0), _bitmap_word_index(size(lines)))
    return eval_once(
        transform(indices, lambda i: coalesce(bitmap[i], lit(_ALL_KEPT))), filter_lines
    )


def drop_shared_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove lines from `text` that also appear in a document with a smaller id.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A to
    Z. Lines under `min_length` code points after trimming are always kept. The first document keeps
    all its copies of a line. `n_lines` is the original line count, `n_dropped` the number removed.

    Every row is returned regardless of text length, and empty input produces empty output. A null
    or empty text counts as one empty line and is unchanged. Rows with the same id count as one
    document, and null ids sort last. Other columns pass through unless an output column has the
    same name.
    """
    temp_col = unique_column_name(docs, "found")
    bitmap = col(temp_col)["keep"]
    n_dropped = aggregate(
        map_values(bitmap),
        lit(0).cast("long"),
        lambda acc, x: acc + bit_count(bitwise_not(x)),
    )
    deduped_text = array_join(
        eval_once(_split_lines(), lambda lines: _apply_keep_bitmap(lines, bitmap)), "\n"
    )
    output_cols = {
        "n_lines": size(_split_lines()).cast("long"),
        "n_dropped": coalesce(n_dropped, lit(0)),
        "text": when(bitmap.isNull(), col("text")).otherwise(deduped_text),
    }
    return (
        join_by_row_key(docs, build_keep_bitmaps(docs, min_length), temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )
