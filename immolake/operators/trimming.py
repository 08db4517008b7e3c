"""Iterative IQR outlier removal, repeated until each group converges."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.constraints import union_all
from immolake.operators.joins import lookup
from immolake.operators.outliers import QUARTILES, Fences
from immolake.operators.quantiles import exact_quantiles
from immolake.sources.scratch import materialize

VALUES_PER_TASK = 1_000_000

_SUMMARY_SCHEMA = "row_count bigint, passes int, kept bigint, lowest double, mean double, highest double"


def trim_outliers_iteratively(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    multiplier: float = 1.5,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Trim each group's finite ``value`` until no outliers remain, and summarize the result.

    Returns ``by``, the group's ``row_count``, the number of ``passes`` that removed outliers, and
    the number of values ``kept`` with their ``lowest``, ``mean`` and ``highest``.

    Iteration runs on value counts. A group with at most ``values_per_task`` distinct values is
    processed in a single task; larger groups run each pass as a distributed job.
    """
    numeric_df = df.select(*by, F.col(value).cast("double").alias("value"))
    counts = materialize(
        numeric_df.groupBy(*by, "value").agg(F.count("*").alias("copies"))
    )
    group_sizes = counts.groupBy(*by).agg(
        F.count("*").alias("distinct_values"), F.sum("copies").alias("row_count")
    )
    large_groups = materialize(
        group_sizes.filter(F.col("distinct_values") > values_per_task)
    )
    small_group_counts = lookup(
        counts, large_groups, by, "left_anti", null_safe=True, spread_by="value"
    )
    return union_all(
        [
            _trim_groups_local(small_group_counts, by, multiplier),
            *_trim_groups_distributed(counts, large_groups, by, multiplier),
        ]
    )


def _trim_groups_local(
    counts: DataFrame, by: Sequence[str], multiplier: float
) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def trim_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("value")
        values = ordered["value"].to_numpy()
        weights = ordered["copies"].to_numpy()
        row_count, passes = weights.sum(), 0
        while True:
            cumulative_weights = weights.cumsum()
            positions = np.array([0.25, 0.75]) * (cumulative_weights[-1] - 1)
            lower = values[
                cumulative_weights.searchsorted(np.floor(positions), side="right")
            ]
            upper = values[
                cumulative_weights.searchsorted(np.ceil(positions), side="right")
            ]
            q1, q3 = lower + (upper - lower) * (positions % 1)
            margin = (q3 - q1) * multiplier
            inlier_mask = (values >= q1 - margin) & (values <= q3 + margin)
            if inlier_mask.all():
                break
            values = values[inlier_mask]
            weights = weights[inlier_mask]
            passes = passes + 1
        return pa.table(
            {
                **{key: group[key][:1] for key in by},
                "row_count": [row_count],
                "passes": pa.array([passes], pa.int32()),
                "kept": [weights.sum()],
                "lowest": values[:1],
                "mean": [np.average(values, weights=weights)],
                "highest": values[-1:],
            }
        )

    schema = f"{counts.select(*by).schema.toDDL()}, {_SUMMARY_SCHEMA}"
    return counts.groupBy(*by).applyInArrow(trim_group, schema)


def _trim_groups_distributed(
    counts: DataFrame, groups: DataFrame, by: Sequence[str], multiplier: float
) -> list[DataFrame]:
    """Trim and summarize ``groups``. A group's remaining values always form a contiguous range."""

    def filter_to_ranges(ranges: DataFrame) -> DataFrame:
        joined = lookup(counts, ranges, by, "inner", null_safe=True, spread_by="value")
        return joined.filter("value BETWEEN low AND high")

    state_columns = [*by, "row_count", "passes"]
    ranges = groups.selectExpr(
        *by,
        "row_count",
        "0 AS passes",
        "double('-inf') AS low",
        "double('inf') AS high",
    )
    fences = Fences.around("q1", "q3", multiplier)
    has_outliers = fences.exclude("low") | fences.exclude("high")
    converged = []
    while not ranges.isEmpty():
        probabilities = {"low": 0, **QUARTILES, "high": 1}
        quantiles = materialize(
            exact_quantiles(
                filter_to_ranges(ranges),
                "value",
                probabilities,
                state_columns,
                "copies",
            )
        )
        converged.append(
            quantiles.filter(~has_outliers).select(*state_columns, "low", "high")
        )
        ranges = quantiles.filter(has_outliers).select(
            *by,
            "row_count",
            F.expr("passes + 1 AS passes"),
            F.greatest("low", fences.low).alias("low"),
            F.least("high", fences.high).alias("high"),
        )
    if not converged:
        return []
    summary = (
        filter_to_ranges(union_all(converged))
        .groupBy(*state_columns)
        .agg(
            F.sum("copies").alias("kept"),
            F.min("value").alias("lowest"),
            F.expr("sum(value * copies) / sum(copies) AS mean"),
            F.max("value").alias("highest"),
        )
    )
    return [summary]
