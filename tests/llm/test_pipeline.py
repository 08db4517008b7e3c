"""Test the five pipeline stages end to end, with documents crafted to exercise each stage."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from immolake.sources.scratch import materialize
from tests.llm import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs):
    """Return each stage's output rows, adding input columns that collide with its output names."""
    conflicting_columns = [
        "rejected",
        "lang_pred",
        "removed_lines",
        "kept",
        "copies",
        "token_ids",
    ]
    results = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(
            stage(
                spark,
                docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("x"))),
                "",
            )
        )
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, frame):
    rng = Random(0)
    texts = {doc_id: prose.text(rng, 60) for doc_id in range(60)}
    passage = "\n".join(prose.text(rng, 20) for _ in range(3))
    texts |= {
        60: prose.text(rng, 100_000),
        61: f"{texts.pop(1)}\n{passage}",
        62: f"{passage}\n{texts[2]}",
        63: passage,
        64: f"{texts[4]} skva",
        65: prose.text(rng, 60, "east"),
        66: None,
        67: "",
    }
    rows = [
        (k, text, "n" if k < 60 else None, "ab"[k % 2], None)
        for k, text in texts.items()
    ]
    rows += [rows[0], (None, prose.text(rng, 60), None, None, None)]

    *filter_outputs, mixed_rows, tokenized_rows = run_stages(spark, frame(SCHEMA, rows))

    ids = [{None, *texts}, *({row.doc_id for row in rows} for rows in filter_outputs)]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {65, 66, 67},
        {63},
        {62, 64},
    ]
    assert (62, texts[2], "n", "a", len(texts[2])) in filter_outputs[1]
    copies = Counter(row.doc_id for row in mixed_rows)
    assert set(mixed_rows) <= set(filter_outputs[2]) and copies[3] == copies[None] == 2
    assert Counter(row.doc_id for row in tokenized_rows) == copies
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in tokenized_rows)


def test_all_stages_handle_empty_input(spark, frame):
    assert run_stages(spark, frame(SCHEMA, [])) == [[]] * 5


def test_pipeline_tokenizes_dataset_end_to_end(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert len({row.doc_id for row in rows}) > 100 and all(row.decoded for row in rows)
