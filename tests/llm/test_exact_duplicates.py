"""Test exact deduplication against a dictionary-based reference."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from immolake.llm.exact_duplicates import mark_exact_duplicates
from immolake.llm.radix_trie import RadixTrie
from tests.compare import assert_same_rows
from tests.llm import prose


@given(
    st.lists(
        st.tuples(st.text("ab", min_size=1, max_size=6).map(str.encode), st.integers())
    )
)
def test_trie_tracks_min_id_and_count_per_key(entries):
    trie, ids_by_key = RadixTrie(), defaultdict(list)
    for key, doc_id in entries:
        trie.insert(key, doc_id)
        ids_by_key[key].append(doc_id)
    expected = sorted(
        (key, min(doc_ids), len(doc_ids)) for key, doc_ids in ids_by_key.items()
    )
    assert sorted(trie.terminals()) == expected

    spilled = []
    while trie.strings:
        first_byte, terminals = trie.pop_largest_subtree()
        assert {key[0] for key, _, _ in terminals} == {first_byte}
        spilled += terminals
    assert (sorted(spilled), trie.bytes) == (expected, 0)


@pytest.mark.parametrize(
    "keep, choose, trie_bytes", [("smallest", min, 1 << 26), ("largest", max, 8000)]
)
def test_kept_ids_are_independent_of_spill_threshold(
    documents, keep, choose, trie_bytes
):
    rng, long_text = Random(0), "x" * 1_000_000
    texts = [
        None,
        "",
        " ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "A",
        "a",
        long_text,
        long_text,
        long_text + "y",
    ]
    texts += (
        rng.choices([prose.text(rng, 20) for _ in range(200)], k=400) + ["hot"] * 200
    )
    rows = list(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-999, 999), len(texts))], texts)
    )
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)

    actual = mark_exact_duplicates(documents(rows), keep, trie_bytes=trie_bytes).drop(
        "text"
    )

    expected = [
        (
            doc_id,
            choose(doc_ids),
            len(doc_ids),
            doc_id == choose(doc_ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in ids_by_text.items()
        for doc_id in doc_ids
    ]
    assert_same_rows(actual.collect(), expected)


def test_identical_rows_get_same_result_and_null_ids_rank_last(documents, any_size):
    docs = documents([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (2, "c")])
    assert Counter(
        map(tuple, mark_exact_duplicates(docs).drop("text_sha256").collect())
    ) == {
        (1, "a", 1, 4, True): 2,
        (2, "a", 1, 4, False): 1,
        (None, "a", 1, 4, False): 1,
        (None, "b", None, 1, True): 1,
        (2, "c", 2, 1, True): 1,
    }
