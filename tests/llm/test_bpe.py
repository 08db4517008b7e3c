"""Test BPE merge trees against a naive loop, and tokenization against the tokenizers library."""

import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from immolake.llm.bpe import Tokenizer, decode_tokens, encode_texts
from immolake.llm.merge_trees import EMPTY, MergeTable
from tests.llm import prose

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x85\x1c\x00\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}",
    *"a B the 's 'LL ' é ΟΔΟΣ İ ß 12 ½ ! я 中 😀 <| <|endoftext|> <|startoftext|>".split(),
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    path = os.path.join(tokenizer_dir, request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def encode_with_reference(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return (
        np.array(ids, "<u4").tobytes(),
        len(ids),
        reference.decode(ids, skip_special_tokens=False),
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=31), min_size=1, max_size=4),
    st.randoms(),
)
def test_merges_leftmost_lowest_rank_pair_first(words, rng):
    merges = [
        (0, 0, 2),
        (0, 1, 3),
        (1, 0, 4),
        (2, 0, 5),
        (3, 3, 6),
        (1, 2, 7),
        (2, 2, 8),
    ]
    rng.shuffle(merges)
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    rows = MergeTable(merges).merge(
        np.array([word + [EMPTY] * (32 - len(word)) for word in words])
    )
    for word, row in zip(words, rows):
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            word[pos : pos + 2] = [merges[rank][2]]
        assert row[row != EMPTY].tolist() == word


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_edge_case_texts_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    packed_ids = tokenizer.encode(pa.array(texts))
    actual = zip(packed_ids.to_pylist(), tokenizer.decode(packed_ids).to_pylist())
    assert list(actual) == [
        encode_with_reference(reference, text)[::2] for text in texts
    ]


def test_encode_texts_matches_reference_tokenizer(both, documents):
    tokenizer, reference = both
    texts = [
        None,
        "",
        "Same",
        "Same",
        "ab" * 5000,
        *[prose.text(Random(0), 90_000)] * 4,
        "end",
    ]
    actual = (
        encode_texts(documents(enumerate(texts)), tokenizer, decode=True)
        .drop("text")
        .collect()
    )
    assert [row[1:] for row in sorted(actual)] == [
        encode_with_reference(reference, text) for text in texts
    ]


def test_byte_level_decoding_round_trips_and_handles_invalid_ids(
    documents, frame, tokenizer_dir
):
    tokenizer = Tokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    docs = documents(enumerate(["".join(TEXT_FRAGMENTS), "  two  spaces \n\n", ""]))
    rows = decode_tokens(encode_texts(docs, tokenizer), tokenizer).collect()
    assert [row.decoded for row in rows] == [row.text for row in rows]

    # Deliberately corrupt ids: one is out of vocabulary and one is an incomplete UTF-8 sequence.
    corrupt_ids = np.array([64, 4_000_000_000, 65, 127], "<u4").tobytes()
    rows = decode_tokens(
        frame("token_ids binary", [(None,), (corrupt_ids,)]), tokenizer
    ).collect()
    assert sorted(row.decoded for row in rows) == ["", "ab\N{REPLACEMENT CHARACTER}"]


def test_rejects_unsupported_normalizer(tokenizer_dir, tmp_path):
    spec = json.loads(Path(tokenizer_dir, "word_bpe_49k.json").read_bytes())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="NFKC"):
        Tokenizer(str(tmp_path / "other.json"))
