"""Byte-pair encoding (BPE) and decoding of texts using the vocabulary in a tokenizer JSON file.

Both are narrow transformations with no shuffle. Token IDs are packed as little-endian unsigned
32-bit integers, the format that training jobs memory-map.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from operator import methodcaller
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.frames import (
    from_byte_buffers,
    null_to_empty,
    to_byte_buffers,
    with_computed_columns,
)
from immolake.llm.merge_trees import EMPTY, MergeTable

# The two common pre-tokenization patterns. Only the GPT-2 pattern preserves whitespace.
_GPT2_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# UTF-8 bytes that never start a whitespace character. A space followed by one of them is a word
# boundary under both patterns, so the chunks between such spaces can be encoded independently.
_IS_NON_SPACE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PACKED_IDS_TYPE = pa.large_binary()


class Tokenizer:
    """Byte-level BPE tokenizer. Raises ``ValueError`` for unsupported settings."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        model = config["model"]
        alphabet = _build_byte_alphabet()
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + word_suffix] for char in alphabet])

        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(map(str.encode, added_vocab), key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._added_tokens = pa.array(list(added_vocab), pa.large_string())
        self._added_ids = pa.array(
            [n.to_bytes(4, "little") for n in added_vocab.values()], _PACKED_IDS_TYPE
        )
        pattern = _word_pattern(
            _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._word_pattern = regex.compile(pattern)
        self._normalizers = list(
            _normalizers(
                _get_pipeline_steps(config["normalizer"], "normalizers"), pattern
            )
        )

        # If no decoder is configured, decoding joins the raw token strings with spaces.
        self._separator = b"" if config["decoder"] else b" "
        char_to_byte = (
            {char: byte for byte, char in enumerate(alphabet)}
            if config["decoder"]
            else {}
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token, token_id in (vocab | added_vocab).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token IDs, processing each distinct chunk and word only once."""
        data, offsets = to_byte_buffers(texts)
        boundaries = self._cuts(data, offsets)
        chunks = from_byte_buffers(
            data, boundaries, pa.large_string()
        ).dictionary_encode()
        chunk_texts = chunks.dictionary.to_numpy(zero_copy_only=False)
        for normalize in self._normalizers:
            chunk_texts = map(normalize, chunk_texts)
        words = pa.array(
            map(self._word_pattern.findall, chunk_texts), pa.list_(pa.string())
        )
        indexed_words = words.flatten().dictionary_encode()
        ids_by_word = self._merged(indexed_words.dictionary).take(indexed_words.indices)
        added_ids = self._added_ids.take(
            pc.index_in(chunks.dictionary, self._added_tokens)
        )
        ids_by_chunk = pc.coalesce(
            added_ids, _concat_by_offsets(ids_by_word, words.offsets.to_numpy())
        )
        return _concat_by_offsets(
            ids_by_chunk.take(chunks.indices), np.searchsorted(boundaries, offsets)
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to text."""
        data, offsets = to_byte_buffers(packed_ids)
        tokens = self._spellings.take(
            np.minimum(data.view(_TOKEN_ID_DTYPE), len(self._spellings) - 1)
        )
        offsets = offsets // _TOKEN_ID_DTYPE.itemsize
        if tokens.null_count:
            offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        sequences = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(sequences, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of chunk boundaries. Each added token is a separate chunk."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces[_IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]]]] = True
        matches_by_text = (
            self._added_pattern.finditer(data, *bounds) for bounds in pairwise(offsets)
        )
        added_spans = np.array(
            [token.span() for matches in matches_by_text for token in matches], int
        )
        # A space before an added token belongs to the preceding chunk and does not start a word.
        is_boundary[added_spans.ravel()[::2] - 1] = False
        is_boundary[added_spans] = is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _merged(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return each word's packed IDs, batching by merge tree depth."""
        depths = np.frexp(pc.binary_length(words).to_numpy())[1]
        batches = [pa.array([], _PACKED_IDS_TYPE)]
        for depth in np.unique(depths).tolist():
            data, offsets = to_byte_buffers(words.filter(depths == depth))
            symbols = self._inner_ids[data]
            last_indices = offsets[1:] - 1
            symbols[last_indices] = self._final_ids[data[last_indices]]
            padded_ids = np.full((len(last_indices), 1 << depth), EMPTY)
            padded_ids[np.arange(1 << depth) < np.diff(offsets)[:, None]] = symbols

            padded_ids = self._merges.merge(padded_ids)
            is_token = padded_ids != EMPTY
            byte_offsets = np.append(
                0, is_token.sum(axis=1).cumsum() * _TOKEN_ID_DTYPE.itemsize
            )
            batches.append(
                from_byte_buffers(
                    padded_ids[is_token].astype(_TOKEN_ID_DTYPE),
                    byte_offsets,
                    _PACKED_IDS_TYPE,
                )
            )
        return pa.concat_arrays(batches).take(depths.argsort(kind="stable").argsort())


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Add packed ``token_ids`` and ``n_tokens`` columns, plus ``decoded`` if ``decode`` is set.

    No tokens are inserted, and texts and words are never truncated. Special tokens in the text map
    to their IDs. Null and empty texts produce no tokens. Each row is encoded independently.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        packed_ids = tokenizer.encode(texts)
        counts = pc.divide(pc.binary_length(packed_ids), _TOKEN_ID_DTYPE.itemsize)
        return (
            [packed_ids, counts, tokenizer.decode(packed_ids)]
            if decode
            else [packed_ids, counts]
        )

    schema = "token_ids binary, n_tokens long" + (", decoded string" if decode else "")
    return with_computed_columns(docs, encode_batch, schema, null_to_empty(text_col))


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token IDs, including special tokens, into a ``decoded`` column.

    Null decodes to an empty string, unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    packed_ids = F.coalesce(token_ids_col, F.lit(b""))
    return with_computed_columns(
        df, lambda ids: [tokenizer.decode(ids)], "decoded string", packed_ids
    )


def _concat_by_offsets(packed_ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive ``offsets`` without copying the data."""
    data, byte_offsets = to_byte_buffers(packed_ids)
    return from_byte_buffers(data, byte_offsets[offsets], _PACKED_IDS_TYPE)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _get_pipeline_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _normalizers(
    steps: list[dict], word_pattern: str
) -> Iterator[Callable[[str], str]]:
    for step in steps:
        match step:
            case {"type": "NFC" | "NFD" as form}:
                yield partial(unicodedata.normalize, form)
            case {"type": "Lowercase"}:
                # Tokenizers lowercase per character, ignoring the Greek final sigma rule.
                yield from (methodcaller("replace", "Σ", "σ"), str.lower)
            case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                if word_pattern != _CLIP_SPLIT_PATTERN:
                    raise ValueError(
                        "white space can only be collapsed where words drop it"
                    )
            case _:
                raise ValueError(f"unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _GPT2_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (_GPT2_SPLIT_PATTERN, _CLIP_SPLIT_PATTERN):
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or (decoder and decoder["type"] != "ByteLevel"):
        raise ValueError(
            "only BPE models with a byte-level decoder, or none, are supported"
        )
    for setting in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(setting):
            raise ValueError(f"unsupported model setting: {setting}")
    for token in config["added_tokens"]:
        is_normalized = token["normalized"] and config["normalizer"]
        if is_normalized or token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"unsupported added token: {token}")
