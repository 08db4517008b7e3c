"""Replay a stored table through a streaming job, for backfills or testing."""

import math

from pyspark.sql import DataFrame

from immolake.streaming.jobs import FEED_SCHEMA, FILES_PER_BATCH, StreamJob

_MIN_BATCHES = 3


def replay(job: StreamJob, path: str) -> DataFrame:
    """Stream the raw listings at ``path`` through ``job`` in micro-batches; return its sink table.

    The stream first processes a single file and stops, so that a faulty job fails fast, then
    resumes from its checkpoint for the rest. Calling again with the same store also resumes. Files
    are read in place, unless there are too few, in which case a repartitioned copy is used.
    """
    store = job.sink.store
    source_df = store.spark.read.schema(FEED_SCHEMA).parquet(path)
    files = source_df.inputFiles()
    if len(files) < _MIN_BATCHES:
        feed_table = f"{job.sink.table}_feed"
        if not store.location(feed_table):
            num_partitions = max(
                _MIN_BATCHES, store.spark.sparkContext.defaultParallelism
            )
            store.replace(feed_table, source_df.repartition(num_partitions, "row_id"))
        path = store.location(feed_table)
        files = store.read(feed_table).inputFiles()

    job.start(path, file_pattern=min(files).rpartition("/")[2]).awaitTermination()
    batch_size = math.ceil((len(files) - 1) / (_MIN_BATCHES - 1))
    job.start(
        path, files_per_batch=min(FILES_PER_BATCH, max(1, batch_size))
    ).awaitTermination()
    return job.result()
