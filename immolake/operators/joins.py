"""Equi-joins that broadcast only after a size check, and otherwise salt hot keys to reduce skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, quoted
from immolake.sources.scratch import materialize
from immolake.sources.sizing import is_small, is_small_in_memory, estimate_input_bytes

# A key is hot if its count reaches the threshold in a sample of _SAMPLE_BYTES of input. Only the
# most frequent keys are salted; adaptive query execution handles the remaining skew.
_SAMPLE_BYTES = 4 * 1024 * 1024
_HOT_KEY_THRESHOLD = 200
_MAX_HOT_KEYS = 100

_SALTS_PER_PARTITION = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on one or more columns with null-safe equality, keeping the left side's join keys."""
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    spread_by: ColumnOrName | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting the table if its input files are small.

    Larger tables use a shuffle join. If ``df`` may be skewed, pass ``spread_by``, an expression
    that varies among rows with the same join key. The keys are then scanned for hot keys, whose
    rows are salted across all tasks, with the matching rows of ``table`` replicated for each salt.
    """
    if is_small(table):
        return _join(df, F.broadcast(table), on, how, null_safe)
    return _salted_join(df, table, on, how, null_safe, spread_by)


def measured_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    spread_by: ColumnOrName | None = None,
) -> DataFrame:
    """Like ``lookup``, but broadcast the table only if it is also small in memory.

    The check costs one scan of a small table. Use it for highly compressible data, such as
    near-duplicates, pairs and node IDs, where a few MB on disk can exhaust a process's memory.
    """
    if is_small_in_memory(table):
        return _join(df, F.broadcast(table), on, how, null_safe)
    # The merge hint stops Spark from auto-broadcasting a side whose files are small.
    return _salted_join(df, table.hint("merge"), on, how, null_safe, spread_by)


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    return (
        join_null_safe(left, right, on, how)
        if null_safe
        else left.join(right, list(on), how)
    )


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    spread_by: ColumnOrName | None,
) -> DataFrame:
    # Cast the join keys so that both sides hash identically even if their types differ.
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in on))
    hot_keys = [] if spread_by is None else _find_hot_keys(df, key_hash)
    if not hot_keys:
        return _join(df, table, on, how, null_safe)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        key_hash.isin(hot_keys), _SALTS_PER_PARTITION * num_partitions
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted_df, replicated_df, [*on, "_salt"], how, null_safe).drop("_salt")


def stored_row_position() -> Column:
    """Return a row ID to use as ``spread_by`` when rows may be exact duplicates.

    The rows must be read directly from storage. Row order is nondeterministic after a shuffle, so
    a retried task could assign different IDs.
    """
    return F.monotonically_increasing_id()


def _find_hot_keys(df: DataFrame, key_hash: Column) -> list[int]:
    sample_df = df.select(key_hash).sample(
        min(1.0, _SAMPLE_BYTES / max(1, estimate_input_bytes(df))), seed=0
    )
    counts_df = (
        sample_df.toDF("value")
        .groupBy("value")
        .count()
        .filter(F.col("count") >= _HOT_KEY_THRESHOLD)
    )
    return [row.value for row in counts_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)]


def recode(df: DataFrame, column: str, transform: Callable[[str], Column]) -> DataFrame:
    """Replace a column with the result of an expensive transform.

    For a low-cardinality column in a large table, the transform is evaluated once per distinct
    value and the results are applied with a broadcast join.
    """
    if not (df.isStreaming or is_small(df)):
        mapping_df = materialize(
            df.select(column).distinct().withColumn("_code", transform(column))
        )
        if is_small(mapping_df):
            joined_df = lookup(df, mapping_df, [column], null_safe=True)
            return joined_df.withColumn(column, F.col("_code")).drop("_code")
    return df.withColumn(column, transform(column))


def find_orphan_keys(
    df: DataFrame, parent_tables: Mapping[str, DataFrame], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and non-null foreign key that is missing from its parent table.

    ``df`` must be read directly from storage, and each parent table must have one row per key.
    The output has the ``keep`` columns, ``key_column`` and ``key_value``.
    """
    df = df.withColumn("_position", stored_row_position())
    for key, parent_df in parent_tables.items():
        parent_keys = parent_df.select(key, F.lit(True).alias("_found"))
        orphan_key = F.when(F.isnull("_found"), F.col(key))
        df = lookup(df, parent_keys, [key], spread_by="_position")
        df = df.withColumn(key, orphan_key).drop("_found")
    unpivoted_df = df.unpivot(
        list(keep), list(parent_tables), "key_column", "key_value"
    )
    return unpivoted_df.dropna(subset="key_value")
