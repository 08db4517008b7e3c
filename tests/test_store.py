"""Tests for table replace, append and drop operations, scratch data and the audit trail."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from immolake.session import run_concurrently
from immolake.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from immolake.sources.sizing import is_small, materialize_for_join
from immolake.sources.store import Store
from immolake.sources.tables import read_table
from tests.compare import csv_rows

EXPORT = "gold.numbers_csv"
TABLE = "silver.numbers"


def ids(store):
    return sorted(row.id for row in store.read(TABLE).collect())


def get_input_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_replace_can_read_from_target_table(spark, store):
    first = store.replace(TABLE, spark.range(4))
    second = store.replace(TABLE, store.read(TABLE).filter("id > 1"))
    assert (first.rows, second.rows, ids(store)) == (4, 2, [2, 3])
    assert not Path(first.path).exists()


def test_staged_and_failed_writes_are_not_visible_to_readers(spark, store):
    store.replace(TABLE, spark.range(2))
    store.stage(TABLE, spark.range(5))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('bad row')) AS id"
    )
    for write in (store.replace, store.append):
        with pytest.raises(PySparkException, match="bad row"):
            write(TABLE, failing_df)
    assert ids(store) == [0, 1]


def test_previous_run_files_are_retained_and_listed_as_superseded(spark, store):
    previous_version = store.replace(TABLE, spark.range(2))
    new_store = Store(spark, store.root)
    new_store.replace(TABLE, spark.range(3))
    assert ids(new_store) == [0, 1, 2]
    new_store.drop_area("silver")
    assert list(new_store.superseded()) == [previous_version.path]
    assert spark.read.parquet(previous_version.path).count() == 2


@pytest.mark.parametrize("own_address", [False, True])
def test_each_run_replaces_export_at_same_path(spark, store, tmp_path, own_address):
    export_paths = {EXPORT: str(tmp_path / "reports" / "flat")} if own_address else {}
    runs = [Store(spark, store.root, export_paths) for _ in range(2)]
    first, second = (
        run.replace(EXPORT, spark.range(n, n + 1)) for n, run in enumerate(runs)
    )

    assert first.path == second.path == runs[0].location(EXPORT)
    assert csv_rows(first.path) == [{"id": "1"}]
    assert list(map(csv_rows, runs[1].superseded())) == [[{"id": "0"}]]
    runs[1].drop_area("gold")
    assert runs[1].location(EXPORT) is None and len(list(runs[1].superseded())) == 2


def test_export_does_not_overwrite_unrelated_files(spark, store, tmp_path):
    (tmp_path / "busy").mkdir()
    (tmp_path / "busy" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Store(spark, store.root, {EXPORT: str(tmp_path / "busy")}).replace(
            EXPORT, spark.range(1)
        )
    assert [path.name for path in (tmp_path / "busy").iterdir()] == ["notes.txt"]


def test_append_is_idempotent_per_label(spark, store):
    for label in ("a", "a", "b"):
        store.append(TABLE, spark.range(2), label)
    assert ids(store) == [0, 0, 1, 1]


def test_drop_area_removes_table_and_resets_stream_checkpoint(spark, store):
    store.append(TABLE, spark.range(2))
    checkpoint = store.checkpoint(TABLE)
    store.drop_area("silver")
    assert store.tables("silver") == []
    assert store.checkpoint(TABLE) != checkpoint
    with pytest.raises(FileNotFoundError, match=TABLE):
        store.read(TABLE)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = get_input_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        [scoped_dir] = run_concurrently(
            spark, [lambda: get_input_dir(materialize(spark.range(1)))]
        )
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_aggregate_of_large_table_is_small_only_after_materialization(spark):
    summary_df = spark.range(5_000_000).selectExpr("max(id) AS highest")
    assert not is_small(summary_df)
    assert is_small(materialize_for_join(summary_df))
