"""Ingestion and load history queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from immolake.plans.ingest import history
from immolake.schema import BRONZE_TABLE
from immolake.sources.store import Store
from immolake.sources.tables import read_table


def audit_layer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, failures, latest status and last successful load per layer."""
    return history.summarize_layer_status(read_table(spark, data_dir, "load_logs"))


def stale_gold_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all successful gold loads, showing which used stale silver data or lost rows."""
    return history.build_gold_lineage(read_table(spark, data_dir, "load_logs"))
