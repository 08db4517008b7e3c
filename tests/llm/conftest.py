"""Fixtures for small Parquet tables and the tokenizer files."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from immolake.llm.frames import arrow_schema


@pytest.fixture
def frame(spark, tmp_path_factory):
    """Return a factory that builds a three-file Parquet table from a schema string and tuples."""

    def create_table(schema, rows):
        pa_schema, rows, table_dir = (
            arrow_schema(schema),
            list(rows),
            tmp_path_factory.mktemp("frame"),
        )
        for part in range(3):
            records = [dict(zip(pa_schema.names, row)) for row in rows[part::3]]
            pq.write_table(
                pa.Table.from_pylist(records, pa_schema), table_dir / f"{part}.parquet"
            )
        return spark.read.schema(schema).parquet(str(table_dir))

    return create_table


@pytest.fixture
def documents(frame):
    """Return a factory that builds a table from (doc_id, text) pairs."""
    return lambda rows: frame("doc_id long, text string", rows)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
