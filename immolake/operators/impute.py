"""Null imputation from per-group statistics. Rows with a null group key are left unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.joins import lookup
from immolake.operators.quantiles import exact_quantiles
from immolake.sources.sizing import materialize_for_join


def group_modes(
    df: DataFrame, column: str, by: Sequence[str] = (), default: object = None
) -> DataFrame:
    """Return each group's non-null mode (the smallest on a tie), or ``default`` if it has none."""
    counts_df = df.groupBy(*by, column).agg((-F.count(column)).alias("_rarity"))
    mode = F.min(F.struct("_rarity", column))[column]
    return counts_df.groupBy(*by).agg(F.coalesce(mode, F.lit(default)).alias(column))


def compute_group_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact per-group medians of several numeric columns in a single scan."""
    unpivoted_df = df.select(
        *by, F.posexplode(F.array(*columns)).alias("_column", "_number")
    )
    medians_df = exact_quantiles(
        unpivoted_df, "_number", {"_median": 0.5}, [*by, "_column"]
    )
    pivot_exprs = [
        F.expr(f"max(_median) FILTER (WHERE _column = {index})").alias(name)
        for index, name in enumerate(columns)
    ]
    return medians_df.groupBy(*by).agg(*pivot_exprs)


def fill_from_groups(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Fill nulls from the same-named columns of ``stats_df``, which has one row per group."""
    if not by:
        global_stats = stats_df.first().asDict()
        return df.withColumns(
            {name: F.coalesce(name, F.lit(x)) for name, x in global_stats.items()}
        )
    aliases = {name: f"_fill_{name}" for name in stats_df.columns if name not in by}
    joined_df = lookup(
        df, stats_df.withColumnsRenamed(aliases), by, spread_by=F.struct(*df.columns)
    )
    filled_df = joined_df.withColumns(
        {name: F.coalesce(name, alias) for name, alias in aliases.items()}
    )
    return filled_df.select(*df.columns)


def impute_mode(
    df: DataFrame, column: str, by: Sequence[str] = (), default: object = None
) -> DataFrame:
    """Fill nulls with the group mode, or the global mode if ``by`` is empty."""
    return fill_from_groups(
        df, materialize_for_join(group_modes(df, column, by, default)), by
    )


def impute_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with the group median, or the global median if ``by`` is empty."""
    return fill_from_groups(
        df, materialize_for_join(compute_group_medians(df, columns, by)), by
    )
