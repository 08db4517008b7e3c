"""Streaming job definitions, each pairing a transformation of the raw feed with a sink table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from immolake.schema import SILVER_TABLE, TABLE_TYPES, to_ddl
from immolake.sources.files import FileSystem
from immolake.sources.store import Store
from immolake.streaming import listings
from immolake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    AppendSink,
    DistinctSink,
    Trigger,
    UpsertSink,
    start_foreach_batch,
)

FEED_SCHEMA = to_ddl(TABLE_TYPES["stg_annonces"])
FILES_PER_BATCH = 4000
BUCKETS_SETTING = "spark.immolake.liveTableBuckets"

# By default a file source skips files that are a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class StreamJob:
    """A transformation of raw listings and the sink that stores its output."""

    transform: Callable[[DataFrame], DataFrame]
    sink: AppendSink
    large_state: bool = False

    def start(
        self,
        feed_path: str,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        files_per_batch: int = FILES_PER_BATCH,
        file_pattern: str = "*",
    ) -> StreamingQuery:
        """Start or resume the job on the Parquet files that arrive under ``feed_path``."""
        reader = self.sink.store.spark.readStream.schema(FEED_SCHEMA).options(
            recursiveFileLookup=True,
            pathGlobFilter=file_pattern,
            maxFilesPerTrigger=files_per_batch,
            **NO_FILE_AGE_LIMIT_OPTIONS,
        )
        output_df = self.transform(reader.parquet(feed_path))
        checkpoint = self._checkpoint_for(feed_path)
        return start_foreach_batch(
            output_df, self.sink.write, checkpoint, trigger, self.large_state
        )

    def forget(self) -> None:
        """Drop the sink table and reset its checkpoint, so the next start reprocesses the feed."""
        self.sink.drop()

    def result(self) -> DataFrame:
        """Read the sink table as of the last completed batch."""
        empty_df = self.sink.store.spark.createDataFrame([], FEED_SCHEMA)
        return self.sink.read(self.transform(empty_df).schema)

    def _checkpoint_for(self, feed_path: str) -> str:
        """Return the checkpoint path, raising if it is already bound to another feed.

        Switching feeds, for example to a reloaded bronze table, would double-count rows.
        """
        checkpoint = self.sink.store.checkpoint(self.sink.table)
        fs = FileSystem(self.sink.store.spark, checkpoint)
        feed_hash = sha256(feed_path.rstrip("/").encode()).hexdigest()
        registered_hashes = fs.names_in(f"{checkpoint}/feed")
        if not registered_hashes:
            fs.touch(f"{checkpoint}/feed/{feed_hash}")
        elif feed_hash not in registered_hashes:
            raise ValueError(
                f"{self.sink.table} follows another feed; start it from scratch"
            )
        return checkpoint


def standardize(store: Store) -> StreamJob:
    """Build the job that casts, standardizes and flags each raw listing."""
    return StreamJob(
        listings.standardized, AppendSink(store, "live.standardized_listings")
    )


def deduplicate(store: Store) -> StreamJob:
    """Build the job that writes each distinct raw listing exactly once."""
    return StreamJob(listings.raw_text, DistinctSink(store, "live.distinct_listings"))


def latest(store: Store) -> StreamJob:
    """Build the job that upserts the latest version of each listing."""
    num_buckets = int(store.spark.conf.get(BUCKETS_SETTING, "16"))
    sink = UpsertSink(store, "live.latest_listings", ["annonce_id"], num_buckets)
    return StreamJob(listings.latest_versions, sink, large_state=True)


def kpis(store: Store) -> StreamJob:
    """Build the job that upserts monthly listing counts and price statistics per city."""
    keys = ["ville", "transaction", "month_start"]
    return StreamJob(
        listings.city_month_kpis, UpsertSink(store, "live.city_month_kpis", keys)
    )


def alerts(store: Store, silver: DataFrame | None = None) -> StreamJob:
    """Build the price outlier job, with fences from ``silver`` or the store's silver table."""
    fences = listings.compute_price_fences(
        store.read(SILVER_TABLE) if silver is None else silver
    )
    transform = partial(listings.price_alerts, fences=fences)
    return StreamJob(transform, AppendSink(store, "live.price_alerts"))


def quality(store: Store) -> StreamJob:
    """Build the job that tracks daily null counts, parse failures and ingestion delay."""
    return StreamJob(
        listings.daily_quality, UpsertSink(store, "live.feed_quality", ["load_date"])
    )


JOBS = {
    job.__name__: job
    for job in (standardize, deduplicate, latest, kpis, alerts, quality)
}
