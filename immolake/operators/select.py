"""Select a few rows from a large table, using per-partition candidates to avoid a global sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.sources.sizing import materialize_for_join


def take_ordered(df: DataFrame, count: int, order_by: str) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``."""
    return df.orderBy(order_by).limit(count)


def sample_rows(df: DataFrame, count: int, key: str, seed: int) -> DataFrame:
    """Sample exactly ``count`` random rows, or all if there are fewer, numbered in ``draw``.

    Rows are ranked by a seeded hash of their unique ``key``, so the sample is independent of
    partitioning.
    """
    sort_keys = [F.xxhash64(F.lit(seed), key), key]
    sampled = df.orderBy(*sort_keys).limit(count)
    return sampled.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("draw"), "*"
    )


def rows_at_minimum(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the column's minimum, with their count in ``rows_at_minimum``."""
    min_value = df.agg(F.min(column)).first()[0]
    ties = materialize_for_join(df.filter(F.col(column) == min_value))
    return ties.withColumn("rows_at_minimum", ties.agg(F.count("*")).scalar())
