"""Numeric expressions that return null instead of raising on invalid values."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolake.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    is_true,
)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace infinities and NaN with null."""
    # Spark sorts NaN above infinity, so this comparison excludes NaN too.
    return F.when(F.abs(number) < math.inf, as_column(number))


def is_finite_positive(number: ColumnOrName) -> Column:
    """Check whether a number is positive and finite. Supports Parquet predicate pushdown."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def truncate_to_int(number: ColumnOrName) -> Column:
    """Truncate to a 32-bit integer, returning null on overflow."""
    return as_column(number).try_cast("int")


def to_decimal(number: ColumnOrName, decimal_type: str) -> Column:
    """Cast to decimal with HALF_UP rounding, returning null on overflow or non-finite input."""
    return as_column(number).try_cast(decimal_type)


def overflows(number: ColumnOrName, decimal_type: str) -> Column:
    """Check whether a finite number overflows the decimal type after rounding."""
    precision, scale = map(int, re.findall(r"\d+", decimal_type))
    magnitude = F.abs(number)
    # The cast is slow, so only evaluate it for values near or above the limit.
    may_overflow = (magnitude > 10.0 ** (precision - scale) / 2) & (
        magnitude < math.inf
    )
    return is_true(may_overflow & to_decimal(number, decimal_type).isNull())


def unit_price(price: ColumnOrName, area: ColumnOrName) -> Column:
    """Return price per unit area rounded to two decimals (HALF_EVEN), or null for a zero area."""
    return finite_or_null(F.rint(F.try_divide(price, area) * 100) / 100)


def building_age(
    year_built: ColumnOrName, as_of_year: int, allow_negative: bool = False
) -> Column:
    """Return whole years since construction, clamping negatives to 0 unless ``allow_negative``."""
    age = F.try_subtract(F.lit(as_of_year), truncate_to_int(year_built))
    return age if allow_negative else F.when(age < 0, 0).otherwise(age)


def bin_by_edges(
    number: ColumnOrName, edges: Sequence[float | None], labels: Sequence[str]
) -> Column:
    """Bin a number by inclusive upper edges. Values above the last edge get the last label."""
    number = as_column(number)
    bins = {
        label: number <= edge for label, edge in zip(labels[:-1], edges, strict=True)
    }
    return first_matching_label({**bins, labels[-1]: number > edges[-1]})


def decimal_mean(total: Column, count: Column) -> Column:
    """Return the mean of scale-2 decimals as a double, or null if there are no values.

    Divides in integer hundredths so that equal means give identical doubles and tie when ranked.
    """
    return F.try_divide((total * 100).cast("double"), count * 100)


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``(current - previous) / previous``, or null if ``previous`` is null or zero."""
    return F.try_divide(current - previous, previous)
