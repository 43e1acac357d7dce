"""Links all 64-bit fingerprints within a given Hamming distance, using a trie self-join.

If the bits are split into blocks, two fingerprints within distance d differ in at most d blocks
(Manku et al., 2007). Each combination of matching blocks gets a table whose keys have those blocks
as their prefix. Prefixes must match exactly, so the subtries below them are independent.

The keys are range-partitioned and read in sorted runs of bounded size, each of which is
self-joined. A subtrie that spans several runs, such as a large cluster of near-duplicates, is
joined across pairs of runs in separate tasks, unless their fixed bits already exceed the distance.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.hamming_trie import HammingTrie
from farelake.sources.scratch import Scratch

_BITS = 64
_SUBTRIE_KEYS = 256
_MAX_MATCHING_BLOCKS = 4
_LONG_LIST_TYPE = pa.list_(pa.int64())
_LINKS_SCHEMA = pa.schema({"ones": _LONG_LIST_TYPE, "others": _LONG_LIST_TYPE})
# Each row holds either the links within a run or a subtrie fragment at a run boundary.
_RUN_RESULTS_SCHEMA = pa.schema(
    [
        *_LINKS_SCHEMA,
        *((name, pa.int64()) for name in ("table", "prefix", "first_key", "fixed")),
        *((name, _LONG_LIST_TYPE) for name in ("keys", "fingerprints")),
    ]
)

Block = tuple[int, int]


def _block_orders(distance: int, n_keys: int) -> list[tuple[int, list[Block]]]:
    """Return each table's prefix length and its (lowest bit, width) blocks, prefix blocks first.

    More matching blocks mean more tables but smaller subtries. The links are the same either way.
    """
    for n_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        n_blocks = distance + n_matching
        if n_keys <= _SUBTRIE_KEYS << _BITS * n_matching // n_blocks:
            break
    boundaries = [_BITS * n // n_blocks for n in range(n_blocks + 1)]
    blocks = [(low, high - low) for low, high in itertools.pairwise(boundaries)]
    return [
        (
            sum(width for _, width in prefix),
            [*prefix, *(b for b in blocks if b not in prefix)],
        )
        for prefix in itertools.combinations(blocks, n_matching)
    ]


def _permute_blocks(fingerprint: Column, blocks: list[Block]) -> Column:
    key, offset = lit(0).cast("long"), 0
    for low, width in blocks:
        block = shiftleft(shiftrightunsigned(fingerprint, low), _BITS - width)
        key = key.bitwiseOR(shiftrightunsigned(block, offset))
        offset = offset + width
    return key


def _build_links(fingerprints: np.ndarray, roots: np.ndarray) -> dict:
    non_root = roots != np.arange(len(roots))
    return {"ones": fingerprints[non_root], "others": fingerprints[roots[non_root]]}


def _join_within_runs(
    keyed: DataFrame, prefix_bits: list[int], distance: int
) -> DataFrame:
    def join_run(
        table: int, keys: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[dict]:
        prefixes = keys >> np.uint64(_BITS - prefix_bits[table])
        offsets = np.flatnonzero(
            np.concatenate([[True], prefixes[1:] != prefixes[:-1], [True]])
        )
        yield _build_links(
            fingerprints, HammingTrie(keys, offsets).groups_within(distance)
        )
        for start, stop in {tuple(offsets[:2]), tuple(offsets[-2:])}:
            fragment = keys[start:stop].view(np.int64)
            yield {
                "table": table,
                "prefix": prefixes.view(np.int64)[start],
                "first_key": fragment[0],
                "fixed": ~np.bitwise_or.reduce(fragment ^ fragment[0]),
                "keys": fragment,
                "fingerprints": fingerprints[start:stop],
            }

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables, signed_keys, fingerprints = (
                column.to_numpy() for column in batch.columns
            )
            # Flipping the sign bit preserves distances and puts the keys in unsigned sort order.
            keys = signed_keys.view(np.uint64) ^ np.uint64(1 << _BITS - 1)
            for table in np.unique(tables).tolist():
                rows = join_run(
                    table, keys[tables == table], fingerprints[tables == table]
                )
                yield pa.RecordBatch.from_pylist(list(rows), _RUN_RESULTS_SCHEMA)

    ordered = keyed.repartitionByRange("table", "key").sortWithinPartitions(
        "table", "key"
    )
    return ordered.mapInArrow(join_batches, from_arrow_schema(_RUN_RESULTS_SCHEMA))


def _join_across_runs(fragments: DataFrame, distance: int) -> DataFrame:
    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for keys, fingerprints, split_offset in zip(*batch.columns):
                offsets = np.array([0, split_offset.as_py(), len(keys)])
                trie = HammingTrie(keys.values.to_numpy().view(np.uint64), offsets)
                roots = trie.groups_between(0, 1, distance)
                rows.append(_build_links(fingerprints.values.to_numpy(), roots))
            yield pa.RecordBatch.from_pylist(rows, _LINKS_SCHEMA)

    def select_side(name: str, *columns: str) -> DataFrame:
        aliased = (
            col(column).alias(f"{name}_{column}") for column in ("first_key", *columns)
        )
        return fragments.select("table", "prefix", *aliased)

    pairs = select_side("a", "fixed").join(
        select_side("b", "fixed"), ["table", "prefix"]
    )
    min_distance = expr("bit_count((a_first_key ^ b_first_key) & a_fixed & b_fixed)")
    pairs = pairs.where(
        (col("a_first_key") < col("b_first_key")) & (min_distance <= distance)
    )
    for name in "ab":
        payload = select_side(name, "keys", "fingerprints")
        pairs = pairs.join(payload, ["table", "prefix", f"{name}_first_key"])
    concatenated = pairs.repartition("table", "a_first_key", "b_first_key").select(
        concat("a_keys", "b_keys"),
        concat("a_fingerprints", "b_fingerprints"),
        size("a_keys"),
    )
    return concatenated.mapInArrow(join_batches, from_arrow_schema(_LINKS_SCHEMA))


def spanning_links(
    fingerprints: DataFrame, distance: int, scratch: Scratch
) -> DataFrame:
    """Return (`one`, `other`) edges that span the connected components of pairs within `distance`.

    The `fingerprint` values must be distinct. Each task emits fewer links than it has keys. The
    run size is Spark's Arrow batch size.
    """
    if not 0 <= distance <= _BITS - _MAX_MATCHING_BLOCKS:
        raise ValueError(
            f"The distance must be from 0 to {_BITS - _MAX_MATCHING_BLOCKS} bits"
        )
    tables = _block_orders(distance, fingerprints.count())
    keys = array(*(_permute_blocks(col("fingerprint"), blocks) for _, blocks in tables))
    keyed = fingerprints.select(posexplode(keys).alias("table", "key"), "fingerprint")
    runs = scratch.materialize(
        _join_within_runs(keyed, [bits for bits, _ in tables], distance)
    )
    cross_run_links = _join_across_runs(runs.where(col("table").isNotNull()), distance)
    links = runs.select(*_LINKS_SCHEMA.names).unionByName(cross_run_links)
    return links.select(inline(arrays_zip(*_LINKS_SCHEMA.names))).toDF("one", "other")
