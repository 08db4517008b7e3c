"""Strict number and date parsers that return null for malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, as_column
from immolake.functions.numeric import finite_or_null
from immolake.functions.text import WHITESPACE, trim

_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _is_well_formed(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern, ignoring surrounding whitespace.

    A failed cast throws inside the JVM and costs about 100 times as much as a successful one, so
    values must be validated before casting.
    """
    return text.rlike(rf"(?U)\A\s*+{pattern}\s*+\z")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite double in decimal or scientific notation.

    A plain cast would also accept ``12d``, ``0x1p3``, ``NaN`` and ``Infinity``.
    """
    text = as_column(text)
    # Most values contain only digits and parse several times faster as integers.
    fast_path = F.when(
        text.rlike(r"\A[0-9]{1,15}+\z"), text.cast("bigint").cast("double")
    )
    number = F.btrim(text, F.lit(WHITESPACE)).cast("double")
    return fast_path.when(
        _is_well_formed(text, _NUMBER_PATTERN), finite_or_null(number)
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    text = as_column(text)
    return F.when(
        _is_well_formed(text, _INTEGER_PATTERN), trim(text).try_cast("bigint")
    )


def parse_date(text: ColumnOrName, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a date as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, then try ``fallback_formats``."""
    text, trimmed = as_column(text), trim(text)
    is_iso = _is_well_formed(text, f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?+")
    iso_date = F.when(is_iso, trimmed.substr(1, 10).try_cast("date"))
    fallback_dates = [F.try_to_date(trimmed, pattern) for pattern in fallback_formats]
    return F.coalesce(iso_date, *fallback_dates) if fallback_dates else iso_date
