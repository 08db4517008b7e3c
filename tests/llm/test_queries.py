"""Tests for the built-in LLM queries, compared with reference SQL, dataset labels and plain Python."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import tokenizers

from immolake.llm import duckdb_sql, queries
from tests.compare import assert_matches_sql, fetch_rows
from tests.llm.test_bpe import encode_with_reference as library_tokens

REFERENCE_SQL = {
    queries.near_dedup: duckdb_sql.NEAR_DUPLICATE_GROUPS,
    queries.top_matches: duckdb_sql.TOP_INNER_PRODUCTS,
    queries.line_dedup: duckdb_sql.TEXTS_WITHOUT_REPEATED_LINES,
    queries.exact_dedup: duckdb_sql.IDENTICAL_TEXT_GROUPS,
}


def fetch_column_by_id(data_dir, table, column):
    rows = fetch_rows(data_dir, f"SELECT #1 AS id, {column} AS value FROM {table}")
    return {row["id"]: row["value"] for row in rows}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, larger_data_dir, query):
    assert_matches_sql(
        query(spark, larger_data_dir), REFERENCE_SQL[query], larger_data_dir
    )


def test_page_main_text_extracts_article(spark, larger_data_dir):
    expected = {}
    for page_id, page in fetch_column_by_id(larger_data_dir, "pages", "html").items():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page_id] = "\n".join(filter(None, lines))
    actual = queries.page_main_text(spark, larger_data_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected


def test_language_id_is_accurate_on_held_out_documents(spark, larger_data_dir):
    labels = fetch_column_by_id(larger_data_dir, "documents", "lang")
    rows = queries.language_id(spark, larger_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct) and sum(
        row.rejected for row in rows
    ) < 0.01 * len(rows)


def test_held_out_toxic_documents_score_higher(spark, larger_data_dir):
    labels = fetch_column_by_id(larger_data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, larger_data_dir).filter("held_out").collect()
    non_toxic, toxic = (
        [row for row in rows if labels.get(row.doc_id) == label] for label in (0, 1)
    )
    is_concordant = [
        positive.score > negative.score for positive in toxic for negative in non_toxic
    ]
    assert sum(is_concordant) > 0.9 * len(is_concordant)
    assert sum(row.predicted for row in toxic) > 0.5 * len(toxic)
    assert sum(row.predicted for row in non_toxic) < 0.03 * len(non_toxic)


def test_shards_contain_every_document_with_size_and_checksum(spark, data_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in fetch_column_by_id(data_dir, "documents", "text").items()
    }
    rows = queries.shuffled_shards(spark, data_dir).collect()
    assert sorted(row.slot * 8 + row.shard for row in rows) == list(range(len(texts)))
    expected = {
        (doc_id, len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, data in texts.items()
    }
    assert {row[:4] for row in rows} == expected


def test_source_mix_meets_each_target_within_half_a_document(spark, larger_data_dir):
    rows = queries.source_mix(spark, larger_data_dir).collect()
    targets = {row.source: row.target for row in rows}
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_token_digests_match_reference_tokenizer(spark, data_dir, tokenizer_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for doc_id, text in fetch_column_by_id(data_dir, "documents", "text").items():
        ids, count, decoded = library_tokens(reference_tokenizer, text)
        expected.append(
            (
                doc_id,
                count,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, data_dir).collect()) == sorted(expected)
