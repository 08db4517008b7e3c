"""Size estimates used to choose broadcast joins and other small-table optimizations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from immolake.sources.scratch import materialize

SMALL_TABLE_SETTING = "spark.immolake.smallTableBytes"

# Compressed size on disk; the in-memory size is several times larger.
_DEFAULT_SMALL_TABLE_BYTES = 8 * 1024 * 1024

# Per-row and per-value overhead in a join's hash table, excluding string contents.
_ROW_OVERHEAD_BYTES = 48
_VALUE_OVERHEAD_BYTES = 16

# Typical size of a Parquet row group, which cannot be split across tasks.
_SPLIT_BYTES = 128 * 1024 * 1024


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all inputs to ``df``. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the inputs to ``df`` are small enough to fit in one task and be broadcast."""
    return estimate_input_bytes(df) <= _get_small_table_threshold(df)


def is_small_in_memory(df: DataFrame) -> bool:
    """Check that ``df`` is small, then scan it to check its hash table fits in twice the limit."""
    if not is_small(df):
        return False
    rows = df.select(F.struct("*").alias("row"))
    memory_bytes = rows.agg(
        F.sum(_ROW_OVERHEAD_BYTES + _estimate_value_bytes(F.col("row"), df.schema))
    ).first()[0]
    return (memory_bytes or 0) <= 2 * _get_small_table_threshold(df)


def _get_small_table_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(_DEFAULT_SMALL_TABLE_BYTES))
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    overhead = F.lit(_VALUE_OVERHEAD_BYTES).cast("long")
    if isinstance(data_type, NumericType | BooleanType):
        return overhead
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            overhead,
        )
    return overhead + F.zeroifnull(F.octet_length(value.cast("string")))


def materialize_for_join(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table before joining it back to that table.

    This lets ``is_small`` use the aggregate's own size. If that is also large, adaptive execution
    can still split skewed partitions, which it cannot do in a join fed directly by an aggregation.
    """
    return agg_df if is_small(agg_df) else materialize(agg_df)


def repartition_if_single_split(df: DataFrame, key: str) -> DataFrame:
    """Repartition a single-split input across all cores ahead of expensive per-row work."""
    if estimate_input_bytes(df) > _SPLIT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
