"""Generic table profiling. Each function scans the table once and returns a small report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.columns import first_matching_label, quoted
from immolake.functions.numeric import finite_or_null
from immolake.functions.parsing import parse_integer, parse_number
from immolake.functions.text import fingerprint, trim
from immolake.operators.joins import lookup
from immolake.operators.quantiles import exact_quantiles
from immolake.sources.scratch import materialize
from immolake.sources.sizing import materialize_for_join


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(map(quoted, columns)), "column_name", "value")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        _unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def _add_missing_column_rows(
    report: DataFrame, columns: Sequence[str], *count_columns: str
) -> DataFrame:
    """Add a row for each column missing from the report, with ``count_columns`` set to zero."""
    one_row = report.sparkSession.range(1, numPartitions=1)
    column_names = one_row.select(F.explode(F.lit(list(columns))).alias("column_name"))
    return column_names.join(report, "column_name", "left").fillna(
        0, list(count_columns)
    )


def _aggregate_per_column(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Return one row per column in a single aggregation; ``aggregates`` maps columns to SQL."""
    rows = [
        F.struct(
            F.lit(name).alias("column_name"), F.expr(f"struct({agg_sql}) AS facts")
        )
        for name, agg_sql in aggregates.items()
    ]
    report = df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    return report.select("column_name", "facts.*")


def _basic_stats_sql(name: str, data_type: str) -> str:
    return f"'{data_type}' AS data_type, count(*) AS row_count, count({quoted(name)}) AS non_null"


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, non-null count, null count and null ratio."""
    return (
        _aggregate_per_column(
            df, {name: _basic_stats_sql(name, dtype) for name, dtype in df.dtypes}
        )
        .withColumn("nulls", F.expr("row_count - non_null"))
        .withColumn("null_share", F.try_divide("nulls", "row_count"))
    )


def compare_tables(copy: DataFrame, original: DataFrame, key: str) -> DataFrame:
    """Profile each column of ``copy`` and count the rows where it differs from ``original``."""

    def stats_sql(name: str, dtype: str) -> str:
        column = quoted(name)
        length = (
            f"coalesce(sum(length({column})), 0)"
            if dtype == "string"
            else "bigint(NULL)"
        )
        changed = f"count_if(NOT {column} <=> _original.{column})"
        return f"{_basic_stats_sql(name, dtype)}, {length} AS text_length, {changed} AS changed_rows"

    joined = copy.join(
        original.select(key, F.struct("*").alias("_original")), key, "left"
    )
    return _aggregate_per_column(
        joined, {name: stats_sql(name, dtype) for name, dtype in copy.dtypes}
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null, blank and exact distinct counts and the maximum length per text column."""
    report = (
        _value_counts(df, columns)
        .withColumn("blank", trim("value") == "")
        .groupBy("column_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(row_count) FILTER (WHERE value IS NULL) AS nulls"),
            F.expr(
                "sum(if(value IS NULL, row_count, 0)) / sum(row_count) AS null_share"
            ),
            F.expr("sum(row_count) FILTER (WHERE blank) AS blanks"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    return _add_missing_column_rows(
        report, columns, "row_count", "nulls", "blanks", "distinct_values"
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each text column's null, integer, decimal and other values, and infer its data type."""
    categories = ("nulls", "integers", "decimals", "others")
    category = first_matching_label(
        {
            "nulls": F.isnull("value"),
            "integers": parse_integer("value").isNotNull(),
            "decimals": parse_number("value").isNotNull(),
        }
    ).otherwise("others")
    report = (
        _unpivot_columns(df, columns)
        .withColumn("kind", category)
        .groupBy("column_name")
        .agg(*(F.expr(f"count_if(kind = '{name}') AS {name}") for name in categories))
    )
    inferred_type = F.expr(
        "CASE WHEN others > 0 OR integers + decimals = 0 THEN 'string' "
        "WHEN decimals > 0 THEN 'double' ELSE 'bigint' END"
    )
    return _add_missing_column_rows(report, columns, *categories).withColumn(
        "inferred_type", inferred_type
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and dense rank of each column's distinct values, including null.

    Only the distinct counts are ranked. There are at most sqrt(2 n) of them for n rows, so the
    window stays small even for a column of unique values.
    """
    counts = materialize_for_join(_value_counts(df, columns))
    partition_clause = "PARTITION BY column_name"
    ranks = (
        counts.groupBy("column_name", "row_count")
        .agg(F.sum("row_count").alias("covered"))
        .selectExpr(
            "column_name",
            "row_count",
            f"row_count / sum(covered) OVER ({partition_clause}) AS share",
            f"dense_rank() OVER ({partition_clause} ORDER BY row_count DESC) AS frequency_rank",
        )
    )
    ranked = lookup(
        counts,
        materialize_for_join(ranks),
        ["column_name", "row_count"],
        spread_by="value",
    )
    return ranked.select("column_name", "value", "row_count", "share", "frequency_rank")


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and quartiles of each column's finite values."""
    counts = materialize(_value_counts(df, columns)).filter(
        finite_or_null("value").isNotNull()
    )
    probabilities = {
        "min_value": 0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "max_value": 1,
    }
    quantiles = exact_quantiles(
        counts, "value", probabilities, ["column_name"], weight="row_count"
    )
    # Scale values by a power of two near the largest magnitude so the sums cannot overflow.
    scale = F.expr(
        "pow(2, least(nvl(floor(log2(max(abs(double(value))))), 0), 1023)) AS unit"
    )
    scaled = lookup(
        counts,
        materialize_for_join(counts.groupBy("column_name").agg(scale)),
        ["column_name"],
    )
    means = scaled.groupBy("column_name").agg(
        F.expr("sum(value / unit * row_count) / sum(row_count) AS centre")
    )
    variance = (
        "try_divide(sum(pow(value / unit - centre, 2) * row_count), sum(row_count) - 1)"
    )
    moments = (
        lookup(scaled, materialize_for_join(means), ["column_name"])
        .groupBy("column_name", "centre", "unit")
        .agg(
            F.expr("centre * unit AS mean"),
            F.expr(f"sqrt({variance}) * unit AS std_dev"),
        )
    )
    report = _add_missing_column_rows(
        quantiles.join(moments, "column_name"), columns, "value_count"
    )
    return report.select(
        "column_name", "value_count", "mean", "std_dev", *probabilities
    )


def count_flags(
    df: DataFrame, flags: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``row_count`` and one column per flag counting its true values."""
    counts = [F.expr(f"count_if({name}) AS {name}") for name in map(quoted, flags)]
    return df.groupBy(*by).agg(F.count("*").alias("row_count"), *counts)


def count_duplicates(df: DataFrame) -> int:
    """Count duplicate rows, excluding first occurrences and treating nulls as equal."""
    counts = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
    return counts.selectExpr("coalesce(sum(_copies - 1), 0)").first()[0]


def repeated_keys(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return duplicate keys, distinguishing exact duplicates from conflicting versions.

    A version is a distinct combination of the text ``columns``; only its hash is shuffled.
    """
    versions = df.groupBy(key, fingerprint(*columns)).agg(
        F.count("*").alias("_copies"),
        F.min(order_by).alias("_first"),
        F.max(order_by).alias("_last"),
    )
    return (
        versions.groupBy(key)
        .agg(
            F.expr("sum(_copies) AS row_count"),
            F.expr("count(*) AS versions"),
            F.expr("sum(_copies) - count(*) AS surplus_copies"),
            F.expr("count(*) > 1 AS conflict"),
            F.min("_first").alias(f"first_{order_by}"),
            F.max("_last").alias(f"last_{order_by}"),
        )
        .filter("row_count > 1")
    )


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, Column]], keep: Sequence[str]
) -> DataFrame:
    """Return one row per rule violation, with the ``keep`` columns, ``rule`` and ``value``.

    ``rules`` maps each rule name to the column it validates and its violation condition.
    """
    checks = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(column).alias("value"),
            violated.alias("_broken"),
        )
        for rule, (column, violated) in rules.items()
    ]
    return (
        df.select(*keep, F.inline(F.array(*checks))).filter("_broken").drop("_broken")
    )
