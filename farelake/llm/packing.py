"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Each document goes to the fill level that minimizes the sum, over all levels, of the squared number
of partially filled windows (Csirik et al., 2006). This keeps a range of gap sizes available, so
most later documents fit an open window. Each task packs its own partition as a stream, so there is
no shuffle and no hot key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    spark_partition_id,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.batches import iter_batch_slices
from farelake.llm.documents import row_key
from farelake.llm.tokenization import BATCH_BYTES
from farelake.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

_PIECE_FIELDS = "doc_id", "start", "length", "doc_tokens", "offset"
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_IDS_PER_PARTITION = 1 << 32
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    level: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.level += len(piece.ids)


class SumOfSquaresPacker:
    """Packs windows of `capacity` tokens, tracking the number of open windows per fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.windows: list[Window] = []
        self.n_tokens = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: list[list[Window]] = [[] for _ in range(capacity)]

    def add(self, document: Piece) -> None:
        """Pack a document, splitting off full windows only if it exceeds the capacity."""
        self.n_tokens += len(document.ids)
        while len(document.ids):
            piece, document = document.split(self.capacity)
            self._place(piece, self._best_level(len(piece.ids)))

    def _best_level(self, size: int) -> int:
        """Return the best fill level to add to, or 0 for a new window. Ties go to the highest."""
        levels = np.append(
            self._counts[: self.capacity - size + 1].nonzero()[0][::-1], 0
        )
        src_delta = np.where(levels > 0, 1 - 2 * self._counts[levels], 0)
        dst_delta = np.where(
            levels + size < self.capacity, 1 + 2 * self._counts[levels + size], 0
        )
        return int(levels[(src_delta + dst_delta).argmin()])

    def _place(self, piece: Piece, level: int) -> None:
        if level:
            window = self._open[level].pop()
            self._counts[level] -= 1
        else:
            window = Window()
            self.windows.append(window)
        window.add(piece)
        if window.level < self.capacity:
            self._open[window.level].append(window)
            self._counts[window.level] += 1

    def finish(self, max_padding: float) -> list[Window]:
        """Return the final windows.

        If padding exceeds `max_padding`, the emptiest windows are split up to fill the widest gaps.
        """
        min_windows = -(-self.n_tokens // self.capacity)
        max_windows = max(
            min_windows, int(self.n_tokens / (self.capacity * (1 - max_padding)))
        )
        n_excess = max(len(self.windows) - max_windows, 0)
        windows_by_level = sorted(self.windows, key=lambda window: window.level)
        unassigned = [
            piece for window in windows_by_level[:n_excess] for piece in window.pieces
        ]
        for window in windows_by_level[n_excess:]:
            while unassigned and window.level < self.capacity:
                piece, remainder = unassigned.pop().split(self.capacity - window.level)
                window.add(piece)
                unassigned += [remainder] if len(remainder.ids) else []
        return windows_by_level[n_excess:]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, special token ids and padding limit for packing.

    A task flushes all its windows after `lot_tokens` tokens, which bounds its memory usage.
    """

    end_id: int
    pad_id: int = 0
    capacity: int = 2048
    max_padding: float = 0.01
    lot_tokens: int = 16 << 20

    def windows(self, documents: Iterable[Piece]) -> Iterator[Window]:
        packer = SumOfSquaresPacker(self.capacity)
        for document in documents:
            packer.add(document)
            if packer.n_tokens >= self.lot_tokens:
                yield from packer.finish(self.max_padding)
                packer = SumOfSquaresPacker(self.capacity)
        yield from packer.finish(self.max_padding)

    def sequence(self, sequence_id: int, window: Window) -> dict:
        is_power_of_two = window.level.bit_count() == 1
        ids = np.full(
            window.level if is_power_of_two else self.capacity,
            self.pad_id,
            TOKEN_ID_DTYPE,
        )
        pieces, offset = [], 0
        for piece in window.pieces:
            ids[offset : offset + len(piece.ids)] = piece.ids
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        return dict(
            sequence_id=sequence_id, ids=ids.tobytes(), n_tokens=offset, pieces=pieces
        )


def pack(docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig) -> DataFrame:
    """Tokenize all documents, append `end_id` to each, and return one row per packed sequence.

    `ids` holds the sequence, encoded as in `tokenization` and padded to the capacity unless
    `n_tokens` is a power of two. `pieces` maps offsets in the sequence to document token ranges.
    Every document token belongs to exactly one piece, regardless of text length.

    A null or empty text yields only `end_id`, null ids stay null, and duplicate rows are each
    packed. Other columns are ignored, and empty input produces no sequences. Sequence ids are
    unique but not consecutive. A retried task produces the same sequences.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = 0

        def iter_documents() -> Iterator[Piece]:
            nonlocal base_sequence_id
            for batch in batches:
                base_sequence_id = batch["partition"][0].as_py() * _IDS_PER_PARTITION
                for row_slice in iter_batch_slices(batch["text"], BATCH_BYTES):
                    ids, offsets = vocabulary.encode(batch["text"][row_slice])
                    ids_with_eos = np.insert(ids, offsets[1:], config.end_id)
                    ids_per_doc = np.split(
                        ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1]
                    )
                    for doc_id, tokens in zip(
                        batch["doc_id"][row_slice].to_pylist(), ids_per_doc
                    ):
                        yield Piece(doc_id, len(tokens), 0, tokens)

        buffer = []
        for i, window in enumerate(config.windows(iter_documents())):
            buffer.append(config.sequence(base_sequence_id + i, window))
            if len(buffer) == _SEQUENCES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, _SEQUENCES_SCHEMA)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, _SEQUENCES_SCHEMA)

    sorted_docs = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        xxhash64(*row_key())
    )
    with_partition_id = sorted_docs.withColumn("partition", spark_partition_id())
    return with_partition_id.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and token `ids`."""

    def with_ids(piece: Column) -> Column:
        start, length = (
            piece[name] * TOKEN_ID_DTYPE.itemsize for name in ("offset", "length")
        )
        return piece.withField("ids", substring("ids", start + 1, length))

    return sequences.select("sequence_id", inline(transform("pieces", with_ids)))
