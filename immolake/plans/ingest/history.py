"""Load history derived from the audit log. Entries are ordered by ``log_id`` only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.ordering import fill_forward
from immolake.sources.audit import FAILED, SUCCESS


def summarize_layer_status(audit_log: DataFrame) -> DataFrame:
    """Return attempts, successes, failures, latest status and last successful load per layer."""
    succeeded = F.col("load_status") == SUCCESS
    success_id = F.when(succeeded, F.col("log_id"))
    return audit_log.groupBy("layer").agg(
        F.count("*").alias("attempts"),
        F.count_if(succeeded).alias("successes"),
        F.count_if(F.col("load_status") == FAILED).alias("failures"),
        F.max_by("load_status", "log_id").alias("last_status"),
        F.max(success_id).alias("last_success_id"),
        F.max_by("rows_loaded", success_id).alias("last_success_rows"),
        F.max_by("logged_at", success_id).alias("last_success_at"),
    )


def build_gold_lineage(audit_log: DataFrame) -> DataFrame:
    """Return the upstream loads, lost row count and stale flag for each successful gold load.

    A load is stale if silver had never been loaded, or not since the latest bronze load.
    """
    successful_loads = audit_log.filter(F.col("load_status") == SUCCESS).selectExpr(
        "log_id",
        "layer",
        "rows_loaded",
        "if(layer = 'silver', struct(log_id, rows_loaded), NULL) AS silver",
        "if(layer = 'bronze', log_id, NULL) AS bronze_log_id",
    )
    return (
        fill_forward(successful_loads, ["silver", "bronze_log_id"], "log_id")
        .filter("layer = 'gold'")
        .selectExpr(
            "log_id",
            "rows_loaded AS gold_rows",
            "silver.log_id AS silver_log_id",
            "bronze_log_id",
            "bigint(silver.rows_loaded) - rows_loaded AS rows_lost",
            "silver IS NULL OR coalesce(bronze_log_id > silver.log_id, false) AS stale",
        )
    )
