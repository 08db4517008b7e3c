"""Column expressions for date parts, period labels and date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, as_column

# Abbreviated month names in Moroccan French.
FRENCH_MONTHS = "jan. fév. mar. avr. mai jui. juil. août sept. oct. nov. déc."


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Extract the year, quarter, month and day of the month as integers."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
    }


def calendar_labels(date: ColumnOrName) -> dict[str, Column]:
    """Extract the integer year and day, month name (``February``) and quarter label (``Q1``)."""
    return {
        "year": F.year(date),
        "month": F.date_format(date, "MMMM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(date)),
        "day": F.dayofmonth(date),
    }


def quarter_label(date: ColumnOrName) -> Column:
    """Format a date as a French quarter label, e.g. ``2024 T1``."""
    return F.concat(F.year(date), F.lit(" T"), F.quarter(date))


def month_label(date: ColumnOrName) -> Column:
    """Format a date as a French month label, e.g. ``fév. 2024``."""
    month_name = F.element_at(F.split(F.lit(FRENCH_MONTHS), " "), F.month(date))
    return F.concat(month_name, F.date_format(date, " yyyy"))


def month_sort_key(date: ColumnOrName) -> Column:
    """Return an integer key, e.g. ``202402``, for sorting month labels on a chart axis."""
    return F.year(date) * 100 + F.month(date)


def period_start(date: ColumnOrName, grain: str) -> Column:
    """Truncate a date to the given grain: day, month, quarter or year."""
    return as_column(date) if grain == "day" else F.trunc(date, grain)


def subtract_months(date: ColumnOrName, months: int) -> Column:
    """Subtract ``months`` from a date. Month-end dates map to the end of the target month."""
    shifted = F.add_months(date, -months)
    return F.when(F.last_day(date) == as_column(date), F.last_day(shifted)).otherwise(
        shifted
    )
