"""Snapshot-based storage for the bronze, silver, gold and audit tables."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from immolake.sources.csv_files import write_csv
from immolake.sources.files import FileSystem
from immolake.sources.scratch import new_scratch_path

LAYERS = ("bronze", "silver", "gold")
AREAS = (*LAYERS, "audit")

BUCKET_COLUMN = "bucket"

_PUBLISHED_MARKER = "_PUBLISHED"
_PARTIAL_MARKER = "_PARTIAL"
_DROPPED_MARKER = "_DROPPED"


@dataclass(frozen=True)
class Snapshot:
    """A fully written version of a table, with the metrics observed during the write."""

    table: str
    path: str
    rows: int
    metrics: dict[str, int]


class Store:
    """Tables stored as Parquet or CSV folders at ``<root>/<area>/<table>/<snapshot number>``.

    Tables are named ``area.table``. Replacing one writes the next numbered folder and then marks
    it as published, so a failed load leaves the last good snapshot readable and a job can replace
    a table that it reads. Concurrent writes to the same table are not supported.

    A name ending in ``_csv`` is a CSV export. External tools read it, so it is published by
    renaming it to a fixed path: ``<root>/<area>/<table>/current``, or its entry in
    ``export_paths``. The previous export is kept as a superseded snapshot.

    A store only deletes superseded snapshots that it wrote itself. Snapshots from earlier runs
    are left to the storage retention policy; ``superseded`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        export_paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._addresses = {
            name: path.rstrip("/") for name, path in (export_paths or {}).items()
        }
        self._files = FileSystem(spark, self.root)
        self._written: dict[str, StructType] = {}

    @classmethod
    def temporary(
        cls, spark: SparkSession, export_paths: Mapping[str, str] | None = None
    ) -> "Store":
        """Create an empty store on shared scratch storage, cleaned up on application exit."""
        return cls(spark, new_scratch_path(spark, "store"), export_paths)

    def create_areas(self) -> None:
        """Create the bronze, silver, gold and audit areas if they are missing."""
        for area in AREAS:
            self._files.make_folder(f"{self.root}/{area}")

    def location(self, table: str) -> str | None:
        """Return the path of the latest published snapshot, or None if the table does not exist."""
        return next(self._published(table), None)

    def buckets(self, table: str) -> dict[str, str]:
        """Map each bucket to its current folder, for a table written by ``replace_buckets``."""
        folders: dict[str, str] = {}
        for path in self._published(table):
            names = [
                name
                for name in self._files.names_in(path)
                if name.startswith(f"{BUCKET_COLUMN}=")
            ]
            if not names:
                break
            folders = {
                name.partition("=")[2]: f"{path}/{name}" for name in names
            } | folders
        return folders

    def tables(self, area: str) -> list[str]:
        """List the names of the published tables and exports in an area."""
        return [table for table in self._known_tables(area) if self.location(table)]

    def read(self, table: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        folders = self._current_folders(table)
        if not folders:
            raise FileNotFoundError(f"{table} has not been loaded into {self.root}")
        return self.read_snapshot(*folders)

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table with ``schema``, or return an empty DataFrame if it does not exist yet."""
        folders = self._current_folders(table)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def create_views(self) -> None:
        """Register each current Parquet table as a temp view, named without the area prefix."""
        for area in self._files.names_in(self.root):
            for table in self.tables(area):
                if not _is_export(table):
                    self.read(table).createOrReplaceTempView(table.partition(".")[2])

    def read_snapshot(self, path: str, *extra_paths: str) -> DataFrame:
        """Read a staged or published snapshot, plus any ``extra_paths`` with the same schema."""
        reader = self.spark.read
        if path in self._written:
            reader = reader.schema(self._written[path])
        return reader.parquet(path, *extra_paths, recursiveFileLookup=True)

    def stage(self, table: str, df: DataFrame, *metrics: Column) -> Snapshot:
        """Write the table's next snapshot without publishing it.

        ``metrics`` are named aggregates, which are evaluated during the write.
        """
        path = self._next_path(table)
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(*) AS _rows"), *metrics)
        if _is_export(table):
            write_csv(observed_df, path)
        else:
            observed_df.write.parquet(path)
        self._written[path] = df.schema
        metric_values = dict(observation.get)
        return Snapshot(table, path, metric_values.pop("_rows"), metric_values)

    def publish(self, *snapshots: Snapshot) -> None:
        """Publish staged snapshots as the current versions of their tables."""
        exports = [snapshot for snapshot in snapshots if _is_export(snapshot.table)]
        for export in exports:
            self._check_address(export.table)
        for snapshot in snapshots:
            self._storage(snapshot.table).touch(f"{snapshot.path}/{_PUBLISHED_MARKER}")
        for export in exports:
            self._retire_export(export.table)
            self._storage(export.table).rename(export.path, self._address(export.table))
            del self._written[export.path]
        for snapshot in snapshots:
            self._remove_own_snapshots(snapshot.table, keep={snapshot.path})

    def replace(self, table: str, df: DataFrame, *metrics: Column) -> Snapshot:
        """Stage and publish one table or CSV export."""
        snapshot = self.stage(table, df, *metrics)
        self.publish(snapshot)
        return (
            replace(snapshot, path=self._address(table))
            if _is_export(table)
            else snapshot
        )

    def replace_buckets(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite only the ``bucket`` partitions present in ``df``."""
        path = self._next_path(table)
        df.write.partitionBy(BUCKET_COLUMN).parquet(path)
        self._written[path] = df.drop(BUCKET_COLUMN).schema
        if any(
            name.startswith(f"{BUCKET_COLUMN}=") for name in self._files.names_in(path)
        ):
            self._files.touch(f"{path}/{_PARTIAL_MARKER}")
            self._files.touch(f"{path}/{_PUBLISHED_MARKER}")
        self._remove_own_snapshots(table, keep=self._snapshots_in_use(table))

    def append(
        self, table: str, df: DataFrame, idempotency_key: str | None = None
    ) -> None:
        """Atomically append rows to a table. Reusing an ``idempotency_key`` adds no rows."""
        current_path = self.location(table)
        path = current_path or self._next_path(table)
        # Spark does not read folders whose name starts with an underscore.
        staging_path = f"{path}/_attempt-{uuid.uuid4().hex}"
        target_path = f"{path}/{idempotency_key or uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        if self._files.exists(target_path):
            self._files.remove_own(staging_path)
        else:
            self._files.rename(staging_path, target_path)
        if current_path is None:
            self._files.touch(f"{path}/{_PUBLISHED_MARKER}")
            self._written[path] = df.schema

    def checkpoint(self, table: str) -> str:
        """Return the table's streaming checkpoint path, which changes when the table is dropped."""
        paths = self._snapshot_paths(table)
        drop_count = sum(
            self._files.exists(f"{path}/{_DROPPED_MARKER}") for path in paths
        )
        return f"{self._folder(table)}/checkpoint-{drop_count}"

    def drop(self, table: str) -> None:
        """Drop a table if it exists."""
        if _is_export(table) and self.location(table):
            self._retire_export(table)
        self._storage(table).touch(f"{self._next_path(table)}/{_DROPPED_MARKER}")
        self._remove_own_snapshots(table, keep=set())

    def drop_area(self, area: str) -> None:
        """Drop all tables in an area, including partially written ones."""
        for table in self._known_tables(area):
            self.drop(table)

    def superseded(self) -> Iterator[str]:
        """Yield the paths of snapshots no longer in use. Call only when no load is running."""
        export_areas = (name.partition(".")[0] for name in self._addresses)
        for area in sorted({*self._files.names_in(self.root), *export_areas}):
            for table in self._known_tables(area):
                in_use = self._snapshots_in_use(table)
                fs = self._storage(table)
                for path in self._snapshot_paths(table):
                    if path not in in_use and not fs.exists(
                        f"{path}/{_DROPPED_MARKER}"
                    ):
                        yield path

    def _published(self, table: str) -> Iterator[str]:
        """Yield the snapshot paths published since the table was last dropped, newest first."""
        fs = self._storage(table)
        paths = (
            [self._address(table)] if _is_export(table) else self._snapshot_paths(table)
        )
        for path in reversed(paths):
            if fs.exists(f"{path}/{_PUBLISHED_MARKER}"):
                yield path
            elif fs.exists(f"{path}/{_DROPPED_MARKER}"):
                return

    def _current_folders(self, table: str) -> list[str]:
        path = self.location(table)
        if path and self._files.exists(f"{path}/{_PARTIAL_MARKER}"):
            return list(self.buckets(table).values())
        return [path] if path else []

    def _snapshots_in_use(self, table: str) -> set[str]:
        buckets = {} if _is_export(table) else self.buckets(table)
        return {
            self.location(table),
            *(folder.rpartition("/")[0] for folder in buckets.values()),
        }

    def _address(self, export: str) -> str:
        return self._addresses.get(export) or f"{self._folder(export)}/current"

    def _check_address(self, export: str) -> None:
        names = self._storage(export).names_in(self._address(export))
        if names and _PUBLISHED_MARKER not in names:
            raise FileExistsError(
                f"{self._address(export)} holds something other than an export"
            )

    def _retire_export(self, export: str) -> None:
        if self._storage(export).exists(self._address(export)):
            self._storage(export).rename(self._address(export), self._next_path(export))

    def _storage(self, table: str) -> FileSystem:
        export_path = self._addresses.get(table)
        return FileSystem(self.spark, export_path) if export_path else self._files

    def _known_tables(self, area: str) -> list[str]:
        stored = [
            f"{area}.{name}" for name in self._files.names_in(f"{self.root}/{area}")
        ]
        return sorted(
            {
                *stored,
                *(name for name in self._addresses if name.startswith(f"{area}.")),
            }
        )

    def _folder(self, table: str) -> str:
        if table in self._addresses:
            return f"{self._addresses[table]}.snapshots"
        area, name = table.split(".", 1)
        return f"{self.root}/{area}/{name}"

    def _snapshot_paths(self, table: str) -> list[str]:
        folder = self._folder(table)
        names = self._storage(table).names_in(folder)
        return [f"{folder}/{name}" for name in names if name.isdigit()]

    def _next_path(self, table: str) -> str:
        paths = self._snapshot_paths(table)
        latest_version = int(paths[-1].rpartition("/")[2]) if paths else 0
        return f"{self._folder(table)}/{latest_version + 1:08d}"

    def _remove_own_snapshots(self, table: str, keep: set[str]) -> None:
        for path in list(self._written):
            if path not in keep and path.rpartition("/")[0] == self._folder(table):
                del self._written[path]
                self._storage(table).remove_own(path)


def _is_export(table: str) -> bool:
    return table.endswith("_csv")
