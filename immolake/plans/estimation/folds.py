"""Cross-fitting folds: each row is scored by a model trained without it or its reposts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 3


def assign_fold() -> Column:
    """Assign a hash-based fold, keeping all rows with the same ``annonce_id`` together."""
    return F.expr(
        f"int(pmod(xxhash64(coalesce(annonce_id, string(row_id))), {NUM_FOLDS})) AS fold"
    )
