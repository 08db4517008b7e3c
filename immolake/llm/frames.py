"""Helpers for preserving input columns and processing text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from immolake.functions.columns import ColumnOrName, as_column, quoted

# Approximate bytes of text processed at a time. The per-row overhead also counts for empty rows.
_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def stash_columns(df: DataFrame, /, **working_cols: ColumnOrName) -> DataFrame:
    """Alias the columns of ``df`` to avoid name collisions, and add ``working_cols``."""
    stashed_cols = [
        F.col(quoted(name)).alias(f"_input_{i}") for i, name in enumerate(df.columns)
    ]
    return df.select(
        *stashed_cols,
        *(as_column(value).alias(name) for name, value in working_cols.items()),
    )


def restore_columns(
    rows: DataFrame, df: DataFrame, /, **result_cols: ColumnOrName
) -> DataFrame:
    """Restore the original columns after ``stash_columns(df)``, and add ``result_cols``."""
    columns = {
        name.lower(): F.col(f"_input_{i}").alias(name)
        for i, name in enumerate(df.columns)
    }
    columns |= {
        name.lower(): as_column(value).alias(name)
        for name, value in result_cols.items()
    }
    return rows.select(*columns.values())


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string array into size-bounded slices. An oversized string is never split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array. This is the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few slices instead of 64 MB, unless the session sets its own limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * _SLICE_BYTES)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Map each size-bounded slice of rows to the columns of ``schema``. Row counts may change."""
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[text]):
                yield pa.record_batch(
                    list(batch_fn(batch[row_slice])), schema=output_schema
                )

    return df.mapInArrow(process_batches, schema)


def compute_struct_column(
    batch_fn: Callable[..., Sequence], schema: str, *inputs: ColumnOrName
) -> Column:
    """Compute a struct column matching ``schema`` from size-bounded slices of ``inputs``.

    The first input is the text. ``batch_fn`` takes one array per input and returns one per field.
    """
    _limit_arrow_batch_size(SparkSession.active())
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                result = list(batch_fn(*batch[row_slice].flatten()))
                yield pa.record_batch(result, schema=output_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(
        process_batches, StructType.fromDDL(schema)
    ).asNondeterministic()(F.struct(*inputs))


def with_computed_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    input_col: ColumnOrName,
) -> DataFrame:
    """Add the fields of ``schema`` as columns, computed from bounded slices of ``input_col``."""
    stashed_df = stash_columns(
        df, result=compute_struct_column(batch_fn, schema, input_col)
    )
    field_names = stashed_df.schema["result"].dataType.names
    return restore_columns(
        stashed_df, df, **{name: F.col("result")[name] for name in field_names}
    )
