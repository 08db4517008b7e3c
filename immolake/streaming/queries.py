"""Entry points that run the streaming jobs on the raw listings in a data directory.

Each processes all available input and returns its sink table. When called again with the same
``store``, a job resumes from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from immolake.sources.store import Store
from immolake.sources.tables import read_table, table_path
from immolake.streaming import jobs
from immolake.streaming.replay import replay


def _run_stream_job(
    job_factory: Callable[[Store], jobs.StreamJob],
    spark: SparkSession,
    data_dir: str,
    store: Store | None,
) -> DataFrame:
    return replay(
        job_factory(store or Store.temporary(spark)),
        table_path(data_dir, "stg_annonces"),
    )


def stream_standardize_listings(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Cast, standardize and flag each raw listing as it arrives."""
    return _run_stream_job(jobs.standardize, spark, data_dir, store)


def stream_dedup_listings(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Deduplicate raw listings, regardless of how late the duplicates arrive."""
    return _run_stream_job(jobs.deduplicate, spark, data_dir, store)


def stream_latest_listing(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert the latest version of each listing as reposts and price changes arrive."""
    return _run_stream_job(jobs.latest, spark, data_dir, store)


def stream_city_month_kpis(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Maintain monthly listing counts and prices per city, updating past months for late data."""
    return _run_stream_job(jobs.kpis, spark, data_dir, store)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Emit an alert for each incoming price outside the IQR fences of the latest silver load."""
    silver = read_table(spark, data_dir, "annonces_clean")
    return _run_stream_job(partial(jobs.alerts, silver=silver), spark, data_dir, store)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Monitor nulls, parse failures and ingestion delay in the raw feed by load date."""
    return _run_stream_job(jobs.quality, spark, data_dir, store)
