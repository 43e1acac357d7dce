import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.llm import queries
from farelake.llm.packing import PackingConfig, Piece, SumOfSquaresPacker, pack
from farelake.llm.vocabulary import Vocabulary
from tests.llm.support import (
    make_documents_df,
    generate_text,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def make_piece(size):
    return Piece(0, size, 0, np.zeros(size, np.uint32))


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(n * n for level, n in Counter(fill_levels).items() if level < 20)

    rng = random.Random(1)
    packer = SumOfSquaresPacker(20)
    for size in rng.choices(range(3, 15), k=300):
        fill_levels = [window.level for window in packer.windows]
        candidates = [[*fill_levels, size]] + [
            [*fill_levels[:n], level + size, *fill_levels[n + 1 :]]
            for n, level in enumerate(fill_levels)
            if level + size <= 20
        ]
        packer.add(make_piece(size))
        assert sum_of_squares(window.level for window in packer.windows) == min(
            map(sum_of_squares, candidates)
        )


def test_splits_documents_only_as_needed_to_meet_padding_limit():
    def pack_windows(max_padding):
        config = PackingConfig(end_id=1, capacity=100, max_padding=max_padding)
        return list(config.windows(make_piece(60) for _ in range(100)))

    assert [len(window.pieces) for window in pack_windows(0.5)] == [1] * 100
    assert len(pack_windows(0.2)) == 75
    assert [window.level for window in pack_windows(0.0)] == [100] * 60


def test_packs_every_token_exactly_once_for_edge_cases(
    spark, vocabulary, ids_of, fragmented
):
    rows = [(n, generate_text(n, 5 + n)) for n in range(40)]
    rows += [(40, None), (41, ""), (42, "Twice"), (42, "Twice"), (None, "No id")]
    rows.append((43, generate_text(0, 30_000)))
    config = PackingConfig(end_id=1, pad_id=9, capacity=64, lot_tokens=500)
    packed_df = pack(
        add_conflicting_columns(make_documents_df(spark, rows)), vocabulary, config
    )
    sequences, actual = packed_df.collect(), Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 64
        )
        assert set(token_ids[sequence.n_tokens :]) <= {9}
        for piece in sequence.pieces:
            piece_tokens = token_ids[piece.offset : piece.offset + piece.length]
            actual.update(
                (piece.doc_id, *pos_token)
                for pos_token in enumerate(piece_tokens, piece.start)
            )
    assert actual == Counter(
        (doc_id, *pos_token)
        for doc_id, text in rows
        for pos_token in enumerate(ids_of(text))
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert "Exchange" not in get_physical_plan(packed_df)
    assert pack(make_documents_df(spark, []), vocabulary, config).count() == 0


def test_packing_is_independent_of_row_order_within_partition(spark, vocabulary):
    rows = [(n, generate_text(n, 20)) for n in range(30)]
    config = PackingConfig(end_id=1, capacity=128)
    forward_df, reversed_df = (
        make_documents_df(spark, order).coalesce(1) for order in (rows, rows[::-1])
    )
    assert (
        pack(forward_df, vocabulary, config).collect()
        == pack(reversed_df, vocabulary, config).collect()
    )


def test_query_covers_all_documents_within_padding_limit(spark, data_dir, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in stored_rows(data_dir, "documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        doc_lengths[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) >= 0.98 * 2048 * len(sequence_lengths)
