"""Readers for a data directory with one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from immolake.schema import TABLE_TYPES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a table from ``data_dir``.

    Known tables use their declared schema, which avoids a schema inference job and reads missing
    columns as null. Pass ``declared=False`` to infer the schema from the files instead.
    """
    reader = spark.read
    if declared and name in TABLE_TYPES:
        reader = reader.schema(to_ddl(TABLE_TYPES[name]))
    return reader.parquet(table_path(data_dir, name))
