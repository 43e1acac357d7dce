"""BPE encoding and decoding of documents, without a shuffle.

A document's token ids are stored as one binary value of little-endian uint32s, the layout that
trainers memory-map. Each task applies BPE merges to the distinct words of its partition in batches,
using the pair occurrence index in `pair_index`.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from farelake.llm.batches import to_binary_array, flatten, iter_batch_slices
from farelake.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

# Larger batches share more words and merge steps, but need about 20x their size in memory.
BATCH_BYTES = 8 << 20


def _convert_column(
    df: DataFrame,
    source_col: str,
    target: StructField,
    convert: Callable[[pa.Array], pa.Array],
    batch_bytes: int,
) -> DataFrame:
    """Replace `source_col` with the converted column `target`, streaming output slice by slice."""
    df = df.drop(target.name)
    col_idx = [name.lower() for name in df.columns].index(source_col)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch[col_idx], batch_bytes):
                rows = batch[batch_slice]
                yield rows.remove_column(col_idx).append_column(
                    target.name, convert(rows[col_idx])
                )

    return df.mapInArrow(
        convert_batches, StructType([*df.drop(source_col).schema, target])
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's `text` with its token `ids` and token count, `n_tokens`.

    No special tokens are inserted, and there is no truncation or padding. Text matching an added
    token encodes to that token. Null and empty texts produce no ids. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, including nulls, unless an output column has the same name.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return to_binary_array(*vocabulary.encode(texts)).cast(pa.binary())

    encoded = _convert_column(
        docs, "text", StructField("ids", BinaryType()), encode_batch, BATCH_BYTES
    )
    return encoded.withColumn(
        "n_tokens", (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's `ids` with the decoded `text`. Null ids decode to an empty string.

    If the vocabulary has no decoder, the raw token strings are joined by spaces. An out-of-range id
    raises an error. Other columns are handled as in `encode`.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        data, offsets = flatten(ids)
        texts = vocabulary.decode(
            data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        )
        return pa.array(texts, pa.string())

    return _convert_column(
        encoded, "ids", StructField("text", StringType()), decode_batch, 1 << 20
    )
