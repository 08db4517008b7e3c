"""Aggregation-based deduplication, which combines duplicates map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName


def distinct_rows(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum ``order_col`` and a ``copies`` row count.

    Nulls compare equal.
    """
    return df.groupBy(*columns).agg(
        F.min(order_col).alias(order_col), F.count("*").alias("copies")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_col: ColumnOrName
) -> DataFrame:
    """Return the row with the highest ``order_col``, such as a version or priority, per key."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, order_col).alias("_row"))
        .select(*keys, "_row.*")
    )
