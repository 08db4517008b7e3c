"""Read and write typed CSV files with lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# UTF-8 with a header and quotes escaped by doubling. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so keep each file small.
_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Fails if the directory exists."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output, preserving embedded newlines, nulls and empty strings."""
    # The reader maps empty fields to nullValue. With the default nullValue (an empty string),
    # quoted empty strings would also be read as null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, nullValue=null_sentinel
    )
    return reader.schema(schema).csv(path)


def read_inferred_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read well-formed CSV files with identical headers, inferring the schema from all rows.

    As in spreadsheets, empty strings are read as null whether or not they are quoted.
    """
    return spark.read.options(
        **_CSV_OPTIONS, inferSchema=True, multiLine=multi_line
    ).csv(path)
