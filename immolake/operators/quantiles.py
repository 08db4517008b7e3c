"""Exact quantiles by distributed selection.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. This module
first builds a histogram to find the narrow buckets containing the target ranks, then filters to
those buckets in a second scan. Only counts are shuffled, and no task sorts a large group.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, as_column, quoted
from immolake.functions.numeric import finite_or_null
from immolake.operators.joins import lookup
from immolake.sources.scratch import drop_scratch_tables, materialize
from immolake.sources.sizing import is_small

# Buckets per doubling of the value, in each successive histogram. The first has buckets 1% wide,
# and a bucket of the last holds about a million distinct doubles, regardless of the distribution.
_BUCKET_RESOLUTIONS = (2**6, 2**19, 2**32)

Quantiles = dict[float, float | None]


def exact_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value``, ignoring null and non-finite values.

    Returns one row per group that has a value: ``by``, ``value_count`` and a double for each
    named probability. Null keys form their own group. ``weight`` names a frequency weight column
    holding the number of rows that each row represents.
    """
    return _select_quantiles(
        _init_selection_state(df, value, by, weight), probabilities, by, 0
    )


def pooled_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    members: DataFrame,
    pool: str,
) -> DataFrame:
    """Like ``exact_quantiles``, for pools of groups that may overlap, as in a cube.

    ``members`` maps the ``pool`` column to the keys of its groups. Values are pre-aggregated by
    group and bucket. Only these counts, and then the few values near a quantile, are replicated
    to every pool containing their group.
    """
    group_keys = [name for name in members.columns if name != pool]
    bucket = "_bucket_0"
    bucket_keys = [*group_keys, bucket]
    pool_bucket_keys = [pool, bucket]
    values = _init_selection_state(df, value, group_keys).withColumn(
        bucket, _bucketize_value(_BUCKET_RESOLUTIONS[0])
    )
    counts = materialize(_aggregate_counts(values, bucket_keys))
    pooled = lookup(counts, members, group_keys, "inner", null_safe=True)
    target_buckets = _build_histogram(pooled, [pool], bucket).filter(
        _contains_quantile_rank_sql(probabilities.values())
    )
    target_buckets = materialize(target_buckets.drop("_copies"))
    bucket_pools = materialize(
        lookup(
            pooled.select(*bucket_keys, pool), target_buckets, pool_bucket_keys, "inner"
        )
    )

    candidates = _aggregate_counts(
        lookup(values, bucket_pools, bucket_keys, "left_semi", null_safe=True),
        [*bucket_keys, "_value"],
    )
    candidates = lookup(
        candidates.drop("_below", "_total"),
        bucket_pools,
        bucket_keys,
        "inner",
        True,
        spread_by="_value",
    )
    candidates = materialize(
        _aggregate_counts(candidates, [*pool_bucket_keys, "_value"])
    )
    drop_scratch_tables(counts, target_buckets, bucket_pools)
    return _select_quantiles(candidates, probabilities, [pool], 1)


def _init_selection_state(
    df: DataFrame, value: ColumnOrName, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Initialize each value's weight and placeholders for its rank offset and group total."""
    return _with_finite_value(df, value).selectExpr(
        *map(quoted, by),
        "_value",
        f"if(_value IS NULL, 0L, {quoted(weight) if weight else 1}) AS _copies",
        "0L AS _below",
        "bigint(NULL) AS _total",
    )


def _select_quantiles(
    values: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str],
    start_depth: int,
) -> DataFrame:
    """Compute quantiles from values already filtered by ``start_depth`` histogram passes.

    Each window partition is a group, or one bucket of a group.
    """
    partition_keys = [*by, *(f"_bucket_{depth}" for depth in range(start_depth))]
    for depth, resolution in enumerate(_BUCKET_RESOLUTIONS[start_depth:], start_depth):
        if is_small(values):
            break
        bucket = f"_bucket_{depth}"
        values = values.withColumn(bucket, _bucketize_value(resolution))
        values = _filter_to_quantile_buckets(
            values, partition_keys, bucket, probabilities.values()
        )
        partition_keys.append(bucket)

    quantiles = [_interpolate(p).alias(name) for name, p in probabilities.items()]
    groups = _build_histogram(values, partition_keys, "_value").groupBy(*by)
    return groups.agg(F.expr("coalesce(max(_total), 0) AS value_count"), *quantiles)


def _with_finite_value(df: DataFrame, value: ColumnOrName) -> DataFrame:
    # Use two projections so an expensive expression is evaluated only once.
    numeric_df = df.withColumn("_value", as_column(value).cast("double"))
    return numeric_df.withColumn("_value", finite_or_null("_value"))


def _bucketize_value(resolution: int) -> Column:
    """Return a bucket index, non-decreasing in the value. The offset keeps exponents positive."""
    magnitude = f"floor((log2(abs(_value)) + 1100) * {resolution})"
    return F.expr(f"if(_value = 0, 0, bigint(signum(_value)) * {magnitude})")


def _aggregate_counts(
    values: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    groups = values.groupBy(*keys, "_below", "_total")
    return groups.agg(F.expr("sum(_copies) AS _copies"), *extra_aggs).filter(
        "_copies > 0"
    )


def _build_histogram(
    values: DataFrame, partition_keys: Sequence[str], bucket: str, *extra_aggs: Column
) -> DataFrame:
    """Build a histogram over ``bucket`` for each window partition.

    Each bucket has its count (``_copies``), rank offset (``_below``) and group total (``_total``).
    """
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_keys))}"
        if partition_keys
        else ""
    )
    cumulative_window = f"{partition_clause} ORDER BY {bucket} ROWS UNBOUNDED PRECEDING"
    return _aggregate_counts(
        values, [*partition_keys, bucket], *extra_aggs
    ).withColumns(
        {
            "_below": F.expr(
                f"_below + sum(_copies) OVER ({cumulative_window}) - _copies"
            ),
            "_total": F.expr(
                f"coalesce(_total, sum(_copies) OVER ({partition_clause}))"
            ),
        }
    )


def _filter_to_quantile_buckets(
    values: DataFrame,
    partition_keys: Sequence[str],
    bucket: str,
    probabilities: Iterable[float],
) -> DataFrame:
    """Materialize the distinct values of buckets containing a rank needed for interpolation."""
    min_max = F.expr("min(_value) AS _lowest"), F.expr("max(_value) AS _highest")
    histogram = _build_histogram(values, partition_keys, bucket, *min_max)
    target_buckets = materialize(
        histogram.filter(_contains_quantile_rank_sql(probabilities))
    )

    # Single-value buckets (e.g. room counts or a very common price) resolve from the histogram.
    keys = [*partition_keys, bucket]
    resolved = target_buckets.filter("_lowest = _highest").withColumnRenamed(
        "_lowest", "_value"
    )
    unresolved = target_buckets.filter("_lowest < _highest").select(
        *keys, "_below", "_total"
    )
    if unresolved.isEmpty():
        return resolved
    if not is_small(unresolved):
        # With very many groups the join needs a shuffle, so pre-aggregate equal values.
        values = _aggregate_counts(values, [*keys, "_value"])
    candidates = lookup(
        values.drop("_below", "_total"), unresolved, keys, "inner", null_safe=True
    )
    return materialize(
        _aggregate_counts(candidates, [*keys, "_value"]).unionByName(
            resolved.drop("_highest")
        )
    )


def _contains_quantile_rank_sql(probabilities: Iterable[float]) -> str:
    return " OR ".join(
        f"(ceil({position}) >= _below AND floor({position}) < _below + _copies)"
        for position in map(_quantile_position_sql, probabilities)
    )


def _quantile_position_sql(probability: float) -> str:
    """Return SQL for the quantile's zero-based position in the sorted values."""
    if not 0 <= probability <= 1:
        raise ValueError(
            f"a probability must lie between 0 and 1, not at {probability}"
        )
    return f"({float(probability)!r}D * (_total - 1))"


def _interpolate(probability: float) -> Column:
    position = _quantile_position_sql(probability)
    low = f"max(_value) FILTER (WHERE _below <= floor({position}))"
    high = f"max(_value) FILTER (WHERE _below <= ceil({position}))"
    fraction = f"max({position} - floor({position}))"
    # Halving is exact and prevents overflow when subtracting two very large values.
    return F.expr(f"2 * ({low} / 2 + ({high} / 2 - {low} / 2) * {fraction})")


def collect_quantiles(
    df: DataFrame, series: Mapping[str, ColumnOrName], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles of a few named expressions in one scan and collect the results.

    One row per series is collected. Using the results as literals avoids a join and recomputing
    the plan that produced them. Quantiles are None for a series without values.
    """
    values = F.array(*(as_column(value).cast("double") for value in series.values()))
    unpivoted = df.select(F.posexplode(values).alias("series", "number"))
    named_probabilities = {f"q{index}": p for index, p in enumerate(probabilities)}
    rows = exact_quantiles(
        unpivoted, "number", named_probabilities, ["series"]
    ).collect()
    rows_by_series = {row.series: row for row in rows}
    return {
        name: {
            p: rows_by_series[index][column] if index in rows_by_series else None
            for column, p in named_probabilities.items()
        }
        for index, name in enumerate(series)
    }


def approximate_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Approximate ``exact_quantiles`` using one mergeable sketch per group and a single shuffle.

    Each estimate is one of the group's values, with relative rank error at most ``rank_error``.
    """
    sketch = F.percentile_approx(
        "_value", list(probabilities.values()), round(1 / rank_error)
    )
    aggregates = F.count("_value").alias("value_count"), sketch.alias("_estimates")
    groups = _with_finite_value(df, value).groupBy(*by).agg(*aggregates)
    estimates = {
        name: F.get("_estimates", index) for index, name in enumerate(probabilities)
    }
    return groups.filter("value_count > 0").withColumns(estimates).drop("_estimates")
