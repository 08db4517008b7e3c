"""Tests for streaming restarts, crash recovery and late-arriving data."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from immolake.schema import TABLE_TYPES
from immolake.streaming import jobs, queries
from tests import rough_tables

RAW_TYPES = TABLE_TYPES["stg_annonces"]


class StreamHarness:
    """Write batches of raw rows to a source folder and restart the job for each batch."""

    def __init__(self, folder, job):
        self.folder, self.job = folder, job
        self.delivered = 0
        folder.mkdir()

    def deliver(self, *rows):
        numbered_rows = [
            {"row_id": self.delivered + i, **row} for i, row in enumerate(rows)
        ]
        rough_tables.write_table(
            self.folder / str(self.delivered), RAW_TYPES, numbered_rows
        )
        self.delivered += len(rows)
        return self.resume()

    def resume(self):
        self.job.start(str(self.folder)).awaitTermination()
        return self.job.sink.store.read(self.job.sink.table).collect()


def crash_once_after_writing(store, table, monkeypatch):
    """Inject a failure after the next write to ``table``, before Spark can commit the batch."""

    def inject_failure(write):
        def write_and_crash(name, *args):
            write(name, *args)
            if name == table:
                monkeypatch.undo()
                raise OSError("crashed on purpose")

        return write_and_crash

    for method in ("append", "replace_buckets"):
        monkeypatch.setattr(store, method, inject_failure(getattr(store, method)))
    return pytest.raises(StreamingQueryException, match="crashed on purpose")


@pytest.mark.parametrize("crashed", ["table", "seen_table"])
def test_drops_duplicates_years_apart_and_after_crash(
    store, tmp_path, monkeypatch, crashed
):
    harness = StreamHarness(tmp_path / "feed", jobs.deduplicate(store))
    harness.deliver(*[{"titre": "Villa", "loaded_at": datetime(2023, 1, 1)}] * 200)

    with crash_once_after_writing(
        store, getattr(harness.job.sink, crashed), monkeypatch
    ):
        harness.deliver(
            {"titre": "Villa", "loaded_at": datetime(2026, 1, 1)},
            {"titre": "villa", "loaded_at": datetime(2020, 1, 1)},
        )

    assert sorted(row.titre for row in harness.resume()) == ["Villa", "villa"]
    assert [
        len(row.digest) for row in store.read(harness.job.sink.seen_table).collect()
    ] == [32, 32]
    assert not os.path.exists(f"{store.checkpoint(harness.job.sink.table)}/state")


def test_older_version_does_not_overwrite_newer_version(store, tmp_path, monkeypatch):
    def make_version(day, price):
        return {"annonce_id": "A", "loaded_at": datetime(2024, 1, day), "prix": price}

    harness = StreamHarness(tmp_path / "feed", jobs.latest(store))
    assert harness.deliver(make_version(5, "50")) == [
        ("A", 0, datetime(2024, 1, 5), None, 50, 50, 1)
    ]

    with crash_once_after_writing(store, harness.job.sink.table, monkeypatch):
        harness.deliver(make_version(1, "10"))
    assert harness.resume() == [("A", 0, datetime(2024, 1, 5), None, 50, 10, 2)]

    assert harness.deliver(make_version(5, None)) == [
        ("A", 2, datetime(2024, 1, 5), None, None, 10, 3)
    ]


def test_upsert_rewrites_only_affected_buckets_and_keeps_one_row_per_id(
    store, tmp_path
):
    def make_versions(count, day):
        return [
            {"annonce_id": f"L{n}", "loaded_at": datetime(2024, 1, day)}
            for n in range(count)
        ]

    harness = StreamHarness(tmp_path / "feed", jobs.latest(store))
    harness.deliver(*make_versions(200, 1))
    initial_buckets = store.buckets(harness.job.sink.table)

    rows = harness.deliver(*make_versions(1, 2))

    assert len(rows) == 200 and sum(row.rows_seen for row in rows) == 201
    assert (
        len(initial_buckets.items() - store.buckets(harness.job.sink.table).items())
        == 1
    )
    assert list(store.superseded()) == []


def test_late_arriving_listing_updates_monthly_kpis(store, tmp_path):
    def make_sale(day, price):
        return {"date_publication": day, "transaction": "Vente", "prix": price}

    harness = StreamHarness(tmp_path / "feed", jobs.kpis(store))
    harness.deliver(make_sale("2023-01-09", "100"), make_sale("2026-05-01", None))

    assert set(harness.deliver(make_sale("2023-01-31", "300"))) == {
        (None, "vente", date(2023, 1, 1), 2, 200, 100, 300),
        (None, "vente", date(2026, 5, 1), 1, None, None, None),
    }


def test_changing_source_requires_job_reset(store, tmp_path):
    job = jobs.quality(store)
    row = {"loaded_at": datetime(2024, 1, 1)}
    StreamHarness(tmp_path / "first", job).deliver(row)
    second_harness = StreamHarness(tmp_path / "second", job)
    with pytest.raises(ValueError, match="another feed"):
        second_harness.deliver(row, row)

    job.forget()

    assert [daily_stats.row_count for daily_stats in second_harness.resume()] == [2]


def test_table_replay_is_idempotent(spark, store, rough_dir):
    row_count = queries.stream_standardize_listings(spark, rough_dir, store).count()
    assert (
        queries.stream_standardize_listings(spark, rough_dir, store).count()
        == row_count
        > 0
    )
