"""Idempotent streaming sinks for a store. Replaying a micro-batch after a failure is safe."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from immolake.functions.text import fingerprint
from immolake.operators.joins import lookup
from immolake.session import temporary_settings
from immolake.sources.scratch import materialize, scratch_scope
from immolake.sources.sizing import materialize_for_join
from immolake.sources.store import BUCKET_COLUMN, Store

Trigger = Mapping[str, object]

# Process all available data, then stop. Use {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# For state that grows with the number of listings: store it on disk with changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config at startup, so queries must start one at a time.
_query_start_lock = Lock()


def make_batch_label(checkpoint: str, batch_id: int) -> str:
    """Return a label for a stream's micro-batch that is stable across retries."""
    return f"{checkpoint.rpartition('/')[2]}-batch-{batch_id:08d}"


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume an update-mode query that passes each micro-batch to ``batch_handler``."""
    writer = (
        stream_df.writeStream.foreachBatch(batch_handler)
        .outputMode("update")
        .trigger(**trigger)
    )
    with _query_start_lock, temporary_settings(
        stream_df.sparkSession, ROCKSDB_STATE_SETTINGS if large_state else {}
    ):
        return writer.option("checkpointLocation", checkpoint).start()


@dataclass(frozen=True)
class AppendSink:
    """Appends each row of a stream to a table exactly once."""

    store: Store
    table: str

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.append(self.table, batch_df, self._label(batch_id))

    def read(self, schema: StructType) -> DataFrame:
        return self.store.read_or_empty(self.table, schema)

    def drop(self) -> None:
        self.store.drop(self.table)

    def _label(self, batch_id: int) -> str:
        return make_batch_label(self.store.checkpoint(self.table), batch_id)


class DistinctSink(AppendSink):
    """Appends rows of string columns, deduplicating within and across micro-batches.

    The only state kept per row is its 32-byte digest, stored in the table ``<table>_seen``.
    """

    @property
    def seen_table(self) -> str:
        return f"{self.table}_seen"

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            distinct_df = materialize(
                batch_df.distinct().withColumn("digest", fingerprint(*batch_df.columns))
            )
            seen_df = self.store.read_or_empty(self.seen_table, "digest binary")
            # The batch is the smaller join side, so the digests of earlier batches are not shuffled.
            duplicates_df = materialize_for_join(
                lookup(seen_df, distinct_df.select("digest"), ["digest"], "left_semi")
            )
            new_df = lookup(distinct_df, duplicates_df, ["digest"], "left_anti")
            # Write digests last, so a crash between the appends cannot mark an unwritten row as seen.
            self.store.append(
                self.table, new_df.select(batch_df.columns), self._label(batch_id)
            )
            self.store.append(
                self.seen_table, new_df.select("digest"), self._label(batch_id)
            )

    def drop(self) -> None:
        self.store.drop(self.seen_table)
        super().drop()


@dataclass(frozen=True)
class UpsertSink(AppendSink):
    """Upserts the changed rows of a streaming aggregation into a table with one row per key.

    Rows are hash-partitioned by key into ``buckets`` directories, and each batch rewrites only the
    affected ones. Use many buckets for a large table; the count is fixed once the table exists.
    """

    keys: Sequence[str]
    buckets: int = 1

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        suffix = f"-of-{self.buckets}"
        bucket_paths = self.store.buckets(self.table)
        layout_matches = bucket_paths and all(
            name.endswith(suffix) for name in bucket_paths
        )
        if self.store.location(self.table) and not layout_matches:
            raise ValueError(f"{self.table} has other buckets; start it from scratch")
        bucket_expr = F.concat(
            F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)), F.lit(suffix)
        )
        with scratch_scope(self.store.spark):
            df = materialize(batch_df)
            affected_buckets = {
                row[0] for row in df.select(bucket_expr).distinct().collect()
            }
            if existing_paths := [
                bucket_paths[name] for name in affected_buckets & bucket_paths.keys()
            ]:
                existing_df = batch_df.sparkSession.read.schema(
                    batch_df.schema
                ).parquet(*existing_paths)
                unchanged_df = lookup(
                    existing_df,
                    df.select(*self.keys),
                    self.keys,
                    "left_anti",
                    null_safe=True,
                )
                df = df.unionByName(unchanged_df)
            bucketed_df = df.withColumn(BUCKET_COLUMN, bucket_expr).hint(
                "rebalance", BUCKET_COLUMN
            )
            self.store.replace_buckets(self.table, bucketed_df)
