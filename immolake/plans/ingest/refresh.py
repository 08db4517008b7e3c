"""Full refresh of all layers, and store reset to recover from a bad load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.constraints import union_all
from immolake.plans.cleaning.silver import load_silver
from immolake.plans.ingest.bronze import load_bronze
from immolake.plans.warehouse.dimensions import DIMENSIONS, SUB_DIMENSIONS
from immolake.plans.warehouse.gold import load_gold
from immolake.rules import DEFAULT_RULES, CleaningRules
from immolake.schema import AUDIT_TABLE, FACT_TABLE
from immolake.sources.audit import read_audit
from immolake.sources.store import LAYERS, Store


def run_full_refresh(
    store: Store,
    csv_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    multi_line: bool = False,
    line_sep: str = "\n",
) -> DataFrame:
    """Rebuild bronze, silver, gold and both exports from a CSV file or directory.

    Each layer reads the persisted upstream layer. The first failure is audited and raised, so no
    downstream layer runs on stale data. Returns this run's three audit log entries.
    """
    load_bronze(store, csv_path, multi_line, line_sep)
    load_silver(store, rules=rules)
    load_gold(store)
    latest_entries = read_audit(store).orderBy(F.desc("log_id")).limit(len(LAYERS))
    return latest_entries.orderBy("log_id").select(
        "layer", "table_name", "rows_loaded", "load_status"
    )


def reset(store: Store) -> None:
    """Drop and recreate the gold, silver and bronze storage areas, preserving the audit log."""
    for layer in reversed(LAYERS):
        store.drop_area(layer)
    store.create_areas()


def reset_and_load_gold(store: Store, silver: DataFrame) -> DataFrame:
    """Reset the store, load gold from ``silver`` and return row counts for the stored tables.

    ``silver`` must come from outside the store, since the reset drops the store's silver layer.
    """
    reset(store)
    load_gold(store, silver)
    dimension_tables = [
        f"gold.{dimension.table}" for dimension in (*SUB_DIMENSIONS, *DIMENSIONS)
    ]
    row_counts = [
        store.read(table).selectExpr(
            f"'{table.partition('.')[2]}' AS table_name", "count(*) AS row_count"
        )
        for table in (*dimension_tables, FACT_TABLE, AUDIT_TABLE)
    ]
    return union_all(row_counts)
