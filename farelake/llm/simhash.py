"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs the same as a
single document. `hamming_join` finds the edges between distinct fingerprints.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from farelake.llm.documents import (
    ROW_KEY,
    join_by_row_key,
    unique_column_name,
    row_key,
    text_or_empty,
)
from farelake.llm.hamming_join import spanning_links
from farelake.operators.graph import connected_components
from farelake.sources.scratch import Scratch, materialize

_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_HASH_BATCH_SIZE = 2**16 - 1


def _simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash. On bytes, `lower` and `split` handle ASCII only."""
    words = text.lower().split()
    shifted = [
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch, bitorder="little").reshape(-1, 64).sum(0, np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a signed long: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Each shingle's words are joined by
    spaces, and every occurrence counts. A text shorter than `shingle_words` forms a single shingle.
    Null texts and texts without words give 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a mapping of each fingerprint to its group's `first` row."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(*row_key(), "doc_id", fingerprint_col))
    with Scratch() as scratch:
        first_row = F.min(struct(*ROW_KEY, "doc_id")).alias("first")
        distinct = scratch.materialize(
            fingerprints.groupBy("fingerprint").agg(first_row)
        )
        edges = spanning_links(distinct, distance, scratch)
        components = connected_components(edges, "one", "other", scratch)
        joined = distinct.join(components, col("fingerprint") == col("node"), "left")
        members = joined.withColumn("component", coalesce("component", "fingerprint"))
        canonical = members.groupBy("component").agg(F.min("first").alias("first"))
        groups = members.select("fingerprint", "component").join(canonical, "component")
        return fingerprints, materialize(groups)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints are connected if their Hamming distance is at most `distance`. `component_id` is
    the smallest id in the row's connected component, including its own. Texts are never truncated.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows and ids
    are preserved. Null ids sort last, so `component_id` is null only if every id in the group is.
    Other columns are ignored, and empty input gives empty output.
    """
    fingerprints, groups = _fingerprint_and_group(docs, shingle_words, distance)
    component_id = col("first.doc_id").alias("component_id")
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group of `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the row's values.
    """
    _, groups = _fingerprint_and_group(docs, shingle_words, distance)
    canonical = groups.filter(col("fingerprint") == col("component")).select("first.*")
    rank_col = unique_column_name(docs, "copy")
    match_col = unique_column_name(docs, "keeper")
    matched = join_by_row_key(docs, canonical.select(*ROW_KEY), match_col).filter(
        col(match_col).isNotNull()
    )
    tiebreaker = to_json(struct(struct("*").dropFields("text", match_col)))
    dedup_window = Window.partitionBy(*row_key()).orderBy(xxhash64(tiebreaker))
    ranked = matched.withColumn(rank_col, row_number().over(dedup_window))
    return ranked.filter(col(rank_col) == 1).drop(rank_col, match_col)
