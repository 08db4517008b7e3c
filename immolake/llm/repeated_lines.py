"""Deduplicate passages across a corpus using sliding windows of lines.

Only 128-bit hashes and positions are shuffled to find duplicates. The first occurrence of each
window is computed with an aggregation, so even a passage shared by a third of the corpus is
combined map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.frames import restore_columns, stash_columns
from immolake.operators.joins import lookup
from immolake.sources.scratch import materialize, materialize_with_cleanup

_DOCUMENT_KEYS = ["id", "version"]
_WINDOW_HASH_COLUMNS = ["high", "low"]
_TRIM_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame,
    window_size: int = 3,
    drop_emptied: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove from ``text`` every window of ``window_size`` lines that duplicates an earlier one.

    Occurrences are ordered by document key (nulls first), then by position within the document.
    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are
    skipped when building windows and removed only if they fall inside a removed window. Windows
    overlap, so longer duplicate passages are removed in full, and a long run of identical lines
    collapses to a single line.

    Adds ``removed_spans``, the merged, zero-based ranges of removed lines (``stop`` is exclusive),
    and ``removed_lines``, their total length. Null texts and texts shorter than the window are
    unchanged. Documents left blank by the removal are kept unless ``drop_emptied`` is set. Rows with
    the same key and text are treated as one document and get the same result; different texts with
    the same key are ordered by text hash. Empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    df = stash_columns(docs, id=key, version=F.xxhash64(text), text=text)
    windows = _hash_line_windows(df, window_size)
    spans_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _merge_spans(_find_duplicate_windows(windows))
    )
    df = lookup(df, spans_df, _DOCUMENT_KEYS, null_safe=True)
    df = df.withColumn("lines", F.when(F.isnotnull("spans"), F.split("text", "\n")))
    if drop_emptied:
        df = df.filter(F.isnull("spans") | _text_between_spans().rlike(r"\S"))
    spans = F.coalesce("spans", F.array())
    output_columns = {
        text: F.when(F.isnull("spans"), F.col("text")).otherwise(_text_between_spans()),
        "removed_spans": spans,
        "removed_lines": F.aggregate(
            spans, F.lit(0), lambda acc, span: acc + span.stop - span.start
        ),
    }
    return restore_columns(df, docs, **output_columns)


def _hash_line_windows(df: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window, with its 128-bit hash (as two longs) and its line range."""
    indexed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            F.btrim(line, F.lit(_TRIM_CHARS)).alias("line"), i.alias("at")
        ),
    )
    non_blank_lines = F.filter(indexed_lines, lambda entry: entry.line != "")
    hash_args_sql = ", ".join(
        f"filled[i + {offset}].line" for offset in range(window_size)
    )
    return df.select(*_DOCUMENT_KEYS, non_blank_lines.alias("filled")).selectExpr(
        *_DOCUMENT_KEYS,
        f"""inline(transform(
            slice(filled, 1, greatest(size(filled) - {window_size - 1}, 0)),
            (entry, i) -> struct(
                xxhash64(1, {hash_args_sql}) AS high, xxhash64(2, {hash_args_sql}) AS low,
                entry.at AS start, filled[i + {window_size - 1}].at + 1 AS stop)))""",
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    windows = materialize(windows)
    position = F.struct(*_DOCUMENT_KEYS, "start")
    hash_stats = windows.groupBy(_WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("times")
    )
    duplicate_hashes = materialize(hash_stats.filter("times > 1").drop("times"))
    matched = lookup(
        windows, duplicate_hashes, _WINDOW_HASH_COLUMNS, "inner", spread_by=position
    )
    return matched.filter(position > F.col("first"))


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows within each document."""
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("found")
    starts_sql = (
        "filter(found, (span, i) -> i = 0 OR span.start > get(found, i - 1).stop)"
    )
    stops_sql = (
        "filter(found, (span, i) -> nvl(span.stop < get(found, i + 1).start, true))"
    )
    spans_sql = f"zip_with({starts_sql}, {stops_sql}, (a, b) -> struct(a.start AS start, b.stop AS stop))"
    return (
        windows.groupBy(_DOCUMENT_KEYS)
        .agg(sorted_spans)
        .selectExpr(*_DOCUMENT_KEYS, f"{spans_sql} AS spans")
    )


def _text_between_spans() -> Column:
    gaps_sql = """zip_with(
        array_prepend(spans.stop, 0), array_append(spans.start, size(lines)),
        (start, stop) -> slice(lines, start + 1, stop - start))"""
    return F.array_join(F.flatten(F.expr(gaps_sql)), "\n")
