"""A byte-level BPE vocabulary that encodes and decodes a batch of texts inside a task."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farelake.llm.batches import to_binary_array, flatten, sizes_to_offsets
from farelake.llm.pair_index import WORD_BOUNDARY, MergeRules, apply_merges

TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level alphabet maps these bytes to themselves and the rest to U+0100 and above.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
# Whether a byte can end a UTF-8 whitespace character. U+3000 is the highest such code point.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" [{_LATIN_LETTERS}]+")
_SPLIT_PROBE_TEXT = (
    f"It's  a\n\n TEST,\t12 345 .\nof cuts.x,, \xa0 here {_LATIN_LETTERS} "
)


class Vocabulary:
    """A BPE tokenizer that loads a `tokenizers` file and reproduces that library's output.

    The library is only used to normalize and pre-tokenize distinct words, so Unicode handling
    matches the original tokenizer exactly. Merging and decoding are implemented here. A file is
    rejected if its model is not plain byte-level BPE, or if its pre-tokenization depends on context
    across word boundaries.
    """

    def __init__(self, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._refuse_unsupported(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._rules = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )

        # Give each added token a placeholder character, making it a word that is never merged.
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        first_free_code = ord(max(_CHAR_TO_BYTE)) + 1
        self._added = {text: chr(first_free_code + n) for n, text in enumerate(added)}
        longest_first = map(re.escape, sorted(added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._plain_spelling = [self._spelled(chr(code)).strip() for code in range(256)]
        self._plain_spelling[ord(" ")] = self._spelled(" a")[:-1]
        self._refuse_unsafe_cuts()
        alphabet = [chr(code) for code in range(first_free_code)]
        self._inner_ids, self._final_ids = (
            np.int32(
                [
                    *(vocab.get(char + end, WORD_BOUNDARY) for char in alphabet),
                    *added.values(),
                ]
            )
            for end in ("", suffix)
        )

        id_to_token = [b""] * (max((vocab | added).values()) + 1)
        for token, token_id in (vocab | added).items():
            is_byte_level = spec["decoder"] and set(token) <= _CHAR_TO_BYTE.keys()
            id_to_token[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token
            )
        self._spellings = pa.array(id_to_token, pa.large_binary())
        self._joint = b"" if spec["decoder"] else b" "

    def _refuse_unsupported(self, spec: dict) -> None:
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        flags = "single_word", "lstrip", "rstrip"
        is_supported = (
            model["type"] == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and "ByteLevel" in json.dumps(spec["pre_tokenizer"])
            and all(
                {char, char + suffix} <= model["vocab"].keys() for char in _CHAR_TO_BYTE
            )
            and (not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel")
            and not any(token[flag] for token in spec["added_tokens"] for flag in flags)
            and not any(
                token["normalized"] and self._normalizer
                for token in spec["added_tokens"]
            )
        )
        if not is_supported:
            raise ValueError("Only plain byte-level BPE tokenizers are supported")

    def _refuse_unsafe_cuts(self) -> None:
        text = _SPLIT_PROBE_TEXT + "".join(self._added)
        chunks, _ = _split_into_chunks(pa.array([text]))
        if "".join(self._all_spelled(chunks)).split() != self._spelled(text).split():
            raise ValueError(
                "Tokenizers that look across the end of a word are not supported"
            )

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _spelled(self, text: str) -> str:
        """Pre-tokenize text into words in the byte-level alphabet, each preceded by a space.

        The space is a safe delimiter because no byte maps to it.
        """
        words = [""]
        for part in self._added_pattern.split(text):
            words += [self._added[part]] if part in self._added else self._split(part)
        return " ".join(words)

    def _all_spelled(self, chunks: pa.Array) -> list[str]:
        """Pre-tokenize chunks, using a lookup table for the common case of one Latin-1 word."""
        is_plain_word = _PLAIN_WORD.fullmatch
        translation_table = self._plain_spelling
        return [
            (
                chunk.translate(translation_table)
                if is_plain_word(chunk)
                else self._spelled(chunk)
            )
            for chunk in chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ]

    def _encode_distinct(self, chunks: pa.Array) -> pa.Array:
        pretokenized = self._all_spelled(chunks)
        code_points = np.frombuffer(
            "".join([*pretokenized, " "]).encode("utf-32-le"), "<u4"
        )
        offsets = sizes_to_offsets(np.fromiter(map(len, pretokenized), np.int64))
        del pretokenized
        is_word_end = np.roll(code_points, -1) == ord(" ")
        symbols = np.where(
            is_word_end, self._final_ids[code_points], self._inner_ids[code_points]
        )
        apply_merges(symbols, self._rules)
        token_positions = np.flatnonzero(symbols != WORD_BOUNDARY)
        ids = symbols[token_positions].view(TOKEN_ID_DTYPE)
        return pa.LargeListArray.from_arrays(token_positions.searchsorted(offsets), ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[chunk_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each slice of `ids` delimited by `offsets`. Invalid UTF-8 becomes U+FFFD."""
        tokens = pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids))
        joined = pc.binary_join(tokens, pa.scalar(self._joint, pa.large_binary()))
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning the chunks and each text's offset into them.

    No token spans a boundary, so identical chunks have identical ids and are encoded only once.
    """
    data, offsets = flatten(texts)
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_boundary[1:] &= ~_MAY_END_SPACE[data]
    is_boundary[1:-1] |= (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    ) & _IS_ASCII_LETTER[data[:-1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
