"""Tests for deduplicating line sequences, compared with a sequential pass over the corpus."""

from random import Random

from immolake.llm.repeated_lines import remove_repeated_lines
from tests.compare import assert_same_rows


def deduplicate_lines_sequentially(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        yield doc_id, "\n".join(remaining_lines), len(removed_indices)


def test_matches_sequential_deduplication(documents, any_size):
    rng = Random(0)
    lines = ["", " ", "a", " a\r", "b", "ab", "c", "d", "É", "e", "f", "g"]
    doc_ids = rng.sample(range(-200, 200), 150)
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 15))))
        for doc_id in doc_ids
    ]
    long_doc_lines = [f"line {number}" for number in range(60_000)]
    rows += [
        (300, "\n".join(long_doc_lines)),
        (301, "\n".join(x if x[-1] != "0" else "-" for x in long_doc_lines)),
    ]

    actual = remove_repeated_lines(documents(rows)).drop("removed_spans").collect()

    assert_same_rows(actual, deduplicate_lines_sequentially(rows))


def test_overlapping_windows_merge_into_spans(documents):
    docs_df = documents([(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd\na\nb")])
    second_doc = remove_repeated_lines(docs_df).filter("doc_id = 2").first()
    assert second_doc == (2, "x\ny\na\nb", [(1, 6), (7, 10)], 8)


def test_handles_nulls_duplicate_rows_and_emptied_documents(documents):
    expected_by_row = {
        (None, "p\nq\nr"): "p\nq\nr",
        (1, "p\nq\nr\n"): "",
        (2, "a\nb\nc"): "a\nb\nc",
        (3, "a\nb\nc\nd"): "d",
        (3, "w\nx\ny\nz"): "w\nx\ny\nz",
        (4, "z\n" * 9): "z\n",
        (5, None): None,
        (6, ""): "",
    }
    docs_df = documents([*expected_by_row, *expected_by_row])
    expected = [(doc_id, text) for (doc_id, _), text in expected_by_row.items()] * 2
    assert_same_rows(
        remove_repeated_lines(docs_df).select(docs_df.columns).collect(), expected
    )
    remaining_df = remove_repeated_lines(docs_df, drop_emptied=True).select(
        docs_df.columns
    )
    assert_same_rows(remaining_df.collect(), [row for row in expected if row[0] != 1])
