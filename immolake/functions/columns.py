"""Small helpers shared by the other expression modules."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, map(as_column, conditions))


def all_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, map(as_column, conditions))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null. Supports chaining ``otherwise``."""
    (label, condition), *remaining = conditions.items()
    result = F.when(condition, label)
    for label, condition in remaining:
        result = result.when(condition, label)
    return result
