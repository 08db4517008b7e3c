"""Contract tests for all operators: extra columns pass through and empty inputs are supported."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from immolake.llm.bpe import encode_texts
from immolake.llm.exact_duplicates import mark_exact_duplicates
from immolake.llm.language import fit_language_model, identify_languages
from immolake.llm.mixing import plan_mix, assign_cyclic_weights, word_count
from immolake.llm.near_duplicates import mark_near_duplicates
from immolake.llm.page_text import extract_main_text
from immolake.llm.pivot_index import build_index, search
from immolake.llm.queries import load_tokenizer
from immolake.llm.repeated_lines import remove_repeated_lines
from immolake.llm.sharding import assign_shards
from immolake.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import assert_same_rows

SCHEMA = (
    "doc_id long, text string, lang string, source string, toxic int, v array<long>"
)
ROWS = [(1, "a\nb\nc", "x", "s", 1, [1]), (2, "a\nb\nc", "y", "s", 0, [2]), (None,) * 6]

# Column names used internally by the operators and their underlying joins.
INTERNAL_COLUMN_NAMES = (
    "id key digest size node root bucket number position draw share weight threshold epochs spans"
    " lines version owner result host path shared main vector pivot block _salt _input_0"
    " _right_key_0 a.b"
).split()


def mix(docs):
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), [1.5], word_count("text"))
    return plan.count_copies(docs, 1.5)


# Operators, keyed by the name of one column that each adds.
OPERATORS = {
    "component_id": mark_near_duplicates,
    "n_chars": lambda docs: extract_main_text(docs, url="source", html="text"),
    "lang_pred": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "removed_lines": remove_repeated_lines,
    "shard": lambda docs: assign_shards(docs, 2),
    "score": lambda docs: score_toxicity(docs, fit_toxicity(docs, docs)),
    "copies": mix,
    "n_tokens": lambda docs: encode_texts(docs, load_tokenizer()),
    "keep_id": mark_exact_duplicates,
}


def with_conflicting_columns(df, *extra_names):
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_extra_columns_unless_replaced_by_output_column(frame, added):
    docs = with_conflicting_columns(frame(SCHEMA, ROWS), added.upper())
    result = OPERATORS[added](docs.withColumn("tags", F.expr("map(1, 2)")))
    rows = [row.asDict() for row in result.collect()]
    assert len(rows) == len(ROWS) and added.upper() not in result.columns
    assert all(
        row[name] == "mine" != row[added]
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_produces_empty_output(frame, added):
    result = OPERATORS[added](frame(SCHEMA, []))
    assert added in result.columns and result.collect() == []


@pytest.mark.parametrize("added", ["component_id", "removed_lines", "shard", "keep_id"])
def test_results_are_unchanged_by_task_retries(frame, added):
    @F.udf("boolean")
    def fail_first_attempt(doc_id):
        if doc_id == 2 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return True

    docs = frame(SCHEMA, ROWS)
    retried_result = OPERATORS[added](docs.filter(fail_first_attempt("doc_id")))
    assert_same_rows(retried_result.collect(), OPERATORS[added](docs).collect())


def test_search_ignores_extra_columns_and_handles_empty_tables(frame):
    docs = with_conflicting_columns(frame(SCHEMA, ROWS), "score")
    empty_docs = frame(SCHEMA, [])
    index = build_index(docs, "doc_id", "v")
    assert sorted(search(index, docs, "doc_id", "v", 5).collect()) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
    ]
    assert search(index, empty_docs, "doc_id", "v", 5).collect() == []
    assert (
        search(build_index(empty_docs, "doc_id", "v"), docs, "doc_id", "v", 5).collect()
        == []
    )


@pytest.mark.parametrize("added", ["removed_lines", "shard", "copies"])
def test_native_operators_run_entirely_in_jvm(frame, monkeypatch, capsys, added):
    docs = frame(SCHEMA, ROWS)
    original_write = type(docs).write.fget
    monkeypatch.setattr(
        type(docs), "write", property(lambda df: df.explain() or original_write(df))
    )
    OPERATORS[added](docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.findall("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans)
