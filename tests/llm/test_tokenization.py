import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import queries
from farelake.llm.pair_index import WORD_BOUNDARY, MergeRules, apply_merges
from farelake.llm.tokenization import decode, encode
from farelake.llm.vocabulary import Vocabulary
from tests.llm.support import make_documents_df, stored_rows, add_conflicting_columns
from tests.support import get_physical_plan, values

FRAGMENTS = [
    *"   \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\x00",
    *"aeAàÉµİΣß一😀7²'.,!",
    *"\N{COMBINING ACUTE ACCENT}\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}",
    *[
        "'s",
        "'LL",
        "the",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]
TEXTS = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=3))).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    return Vocabulary(path), Tokenizer.from_file(path)


def round_trip(hf_tokenizer, text):
    ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, hf_tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(st.none() | TEXTS, max_size=6))
def test_encode_and_decode_match_hf_tokenizer(both, texts):
    vocabulary, hf_tokenizer = both
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    ids_per_text = [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    expected = [round_trip(hf_tokenizer, text) for text in texts]
    assert list(zip(ids_per_text, vocabulary.decode(ids, offsets))) == expected


def test_decoding_invalid_utf8_matches_hf_tokenizer(both):
    vocabulary, hf_tokenizer = both
    ids = np.random.default_rng(0).integers(0, 400, 2000, np.uint32)
    assert vocabulary.decode(ids, np.array([0, 2000])) == [
        hf_tokenizer.decode(ids.tolist(), False)
    ]


def test_repeated_symbols_merge_left_to_right():
    symbols = np.array(
        [WORD_BOUNDARY, 0, 0, 0, 0, 0, WORD_BOUNDARY, 0, 0, 0, WORD_BOUNDARY]
    )
    apply_merges(symbols, MergeRules([(0, 0, 1), (1, 0, 2)]))
    assert symbols[symbols != WORD_BOUNDARY].tolist() == [1, 2, 2]


def test_rejects_unsupported_vocabularies(tokenizer_dir, tmp_path):
    with pytest.raises(ValueError, match="later merge"):
        MergeRules([(1, 0, 2), (0, 0, 1)])
    spec = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="across the end of a word"):
        Vocabulary(str(tmp_path / "unsplit.json"))


def test_round_trip_handles_edge_cases_without_shuffle(spark, both):
    vocabulary, hf_tokenizer = both
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice"),
        (3, "Twice"),
        (4, "a" * 50_001 + " ab" * 50_000),
    ]
    rows.append((None, "No id"))
    encoded_df = encode(
        add_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    decoded_df = decode(encoded_df, vocabulary)
    expected = [(doc_id, *round_trip(hf_tokenizer, text)) for doc_id, text in rows]
    assert values(decoded_df, "doc_id", "n_tokens", "text", "row") == [
        (doc_id, len(ids), text, "extra") for doc_id, ids, text in expected
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_round_trip_query_digests_match_hf_tokenizer(spark, data_dir, tokenizer_dir):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = []
    for doc_id, text in sorted(stored_rows(data_dir, "documents", "doc_id", "text")):
        ids, decoded = round_trip(hf_tokenizer, text)
        contents = np.array(ids, "<u4").tobytes(), decoded.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert values(queries.token_round_trip(spark, data_dir)) == expected
