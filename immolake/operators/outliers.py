"""Outlier flags by the interquartile range (IQR) rule. Flags are never null; no rows are dropped."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, as_column, is_true
from immolake.operators.joins import lookup
from immolake.operators.quantiles import Quantiles, collect_quantiles, exact_quantiles
from immolake.sources.sizing import materialize_for_join

QUARTILES = {"q1": 0.25, "q3": 0.75}


class Fences(NamedTuple):
    """Tukey's fences: the inclusive lower and upper bounds for non-outlier values."""

    low: Column
    high: Column

    @classmethod
    def around(
        cls, q1: ColumnOrName, q3: ColumnOrName, multiplier: float = 1.5
    ) -> "Fences":
        """Build fences ``multiplier`` IQRs below the ``q1`` column and above the ``q3`` column."""
        q1, q3 = as_column(q1), as_column(q3)
        margin = (q3 - q1) * multiplier
        return cls(q1 - margin, q3 + margin)

    @classmethod
    def of(cls, quantiles: Quantiles, multiplier: float = 1.5) -> "Fences":
        """Build literal fences from collected quartiles, or null fences if there were no values."""
        q1, q3 = quantiles[0.25], quantiles[0.75]
        if q1 is None:
            return cls(F.lit(None).cast("double"), F.lit(None).cast("double"))
        margin = (q3 - q1) * multiplier
        return cls(F.lit(q1 - margin), F.lit(q3 + margin))

    def exclude(self, value: ColumnOrName) -> Column:
        """Return a boolean column that is true where ``value`` is strictly outside the fences."""
        value = as_column(value)
        return is_true((value < self.low) | (value > self.high))


def flag_group_outliers(
    df: DataFrame, column: str, by: Sequence[str], multiplier: float = 1.5
) -> DataFrame:
    """Add a ``<column>_outlier`` flag using per-group quartiles; false if a group key is null."""
    quartiles_df = exact_quantiles(df, column, {"_q1": 0.25, "_q3": 0.75}, by).drop(
        "value_count"
    )
    is_outlier = Fences.around("_q1", "_q3", multiplier).exclude(column)
    joined_df = lookup(
        df, materialize_for_join(quartiles_df), by, spread_by=F.struct(*df.columns)
    )
    return joined_df.select(*df.columns, is_outlier.alias(f"{column}_outlier"))


def is_above_quantile(df: DataFrame, column: str, probability: float) -> Column:
    """Return a flag for values strictly above the given quantile of the whole column."""
    threshold = collect_quantiles(df, {column: column}, [probability])[column][
        probability
    ]
    return is_true(F.col(column) > threshold)
