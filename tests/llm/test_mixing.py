"""Test mix targets against hand-computed values, and thresholds against a per-source sort."""

from collections import Counter
from random import Random

import pytest

from immolake.llm.mixing import plan_mix, assign_cyclic_weights, word_count

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_word_count_splits_on_ascii_whitespace_only(documents):
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a\vb\fc",
        "a\xa0b\x1cc\x85d\N{EM SPACE}e",
        "w " * 300_000,
    ]
    counts = documents(enumerate(texts)).select("doc_id", word_count("text")).collect()
    assert [count for _, count in sorted(counts)] == [0, 0, 0, 3, 1, 300_000]


def test_assigns_weights_in_code_point_order_with_nulls_last(frame):
    docs = frame(
        "source string", [(name,) for name in (None, "é", "b", "Z", "😀", "b", "ﬁ")]
    )
    weights = dict(assign_cyclic_weights(docs, [3, 1, 2]).collect())
    assert weights == {"Z": 3, "b": 1, "é": 2, "ﬁ": 3, "😀": 1, None: 2}


def test_redistributes_excess_until_no_source_exceeds_its_cap(frame):
    sizes = {
        "tiny": 10,
        "small": 190,
        "large": 500,
        None: 300,
        "blank": None,
        "unlisted": 0,
    }
    docs = frame(
        DOC_SIZE_SCHEMA,
        [(doc_id, *source) for doc_id, source in enumerate(sizes.items())],
    )
    weights = frame(WEIGHTS_SCHEMA, zip(sizes, [4.0, 2.0, 1.5, 0.5, 2.0]))

    plan = plan_mix(docs, weights, [1.5, 9], "size")

    targets = {(row.share, row.source): row.target for row in plan.thresholds.collect()}
    assert [targets[1.5, source] for source in sizes] == pytest.approx(
        [20, 380, 825, 275, 0, 0]
    )
    assert [targets[9, source] for source in sizes] == [20, 380, 1000, 600, 0, 0]
    assert Counter(row.doc_id for row in plan.take(docs, 1.5).collect()) == {
        0: 2,
        1: 2,
        2: 2,
        3: 1,
    }
    with pytest.raises(ValueError, match="shares"):
        plan.take(docs, 1)


def test_thresholds_match_sort_based_reference_and_mixes_are_nested(frame, any_size):
    rng, shares = Random(0), [0.1, 0.7, 1.5]
    sources = rng.choices(["hot", "b", None], [8, 1, 1], k=9000)
    rows = [
        (doc_id, source, rng.randint(0, 50)) for doc_id, source in enumerate(sources)
    ]
    docs = frame(DOC_SIZE_SCHEMA, rows + rows[:500] + [(None, "b", 7)] * 3)
    plan = plan_mix(
        docs,
        frame(WEIGHTS_SCHEMA, [("hot", 5.0), ("b", 1.0), (None, 0.5)]),
        shares,
        "size",
    )
    token_counts = Counter()
    for source, draw, size in docs.select("source", plan.draw, "size").collect():
        token_counts[draw, source] += size

    previous_copies = Counter()
    for share in shares:
        mix = plan.count_copies(docs, share).collect()
        for source, total, target in {
            (row.source, row.source_size, row.target) for row in mix
        }:
            cumulative_sizes = [target // total * total]
            for draw in sorted(
                draw for draw, draw_source in token_counts if draw_source == source
            ):
                cumulative_sizes.append(
                    cumulative_sizes[-1] + token_counts[draw, source]
                )
            sampled_size = sum(
                row.size * row.copies for row in mix if row.source == source
            )
            assert sampled_size == min(
                reversed(cumulative_sizes), key=lambda size: abs(size - target)
            )
        copies = Counter({row.doc_id: row.copies for row in mix})
        assert previous_copies <= copies and max(copies.values()) <= 2
        previous_copies = copies
