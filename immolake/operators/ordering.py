"""Operators that depend on a global row order but avoid a single-partition sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, quoted
from immolake.operators.joins import lookup
from immolake.sources.scratch import materialize
from immolake.sources.sizing import is_small, materialize_for_join

# A block holds at most 2**12 consecutive IDs, and a parent block at most 2**12 child blocks.
_BLOCK_BITS = 12
_ID_BITS = 64

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def fill_forward(
    df: DataFrame, columns: Sequence[str], order_col: str, backfill: bool = False
) -> DataFrame:
    """Forward-fill nulls in ``columns``, ordered by the unique integer column ``order_col``.

    With ``backfill``, leading nulls take the first non-null value. Rows are filled within blocks
    of consecutive IDs, and each block gets a carry-in value from summaries of the preceding blocks.
    """
    quoted_cols = [quoted(name) for name in columns]
    order_col = quoted(order_col)
    rows_df = df.withColumn(
        "_block", F.expr(f"shiftright(bigint({order_col}), {_BLOCK_BITS})")
    )
    blocks_df = rows_df.groupBy("_block").agg(
        *_first_last_aggregates(quoted_cols, quoted_cols, order_col)
    )
    carry_in_df = _compute_carry_in_values(
        blocks_df, len(columns), backfill, _ID_BITS - _BLOCK_BITS
    )

    window = f"PARTITION BY _block ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
    block_fills = {
        name: F.expr(f"last({quoted(name)}, true) OVER ({window})") for name in columns
    }
    carry_in_fills = {
        name: F.coalesce(name, f"_inherited_{i}") for i, name in enumerate(columns)
    }
    joined_df = lookup(rows_df.withColumns(block_fills), carry_in_df, ["_block"])
    return joined_df.withColumns(carry_in_fills).drop(*carry_in_df.columns)


def fill_forward_column(
    df: DataFrame, column: str, order_col: str, backfill: bool = False
) -> DataFrame:
    """Apply ``fill_forward`` to a single column of a wide, materialized table.

    Only ``column`` and ``order_col`` are sorted. Full rows with a non-null value are never shuffled.
    """
    is_null = F.isnull(column)
    narrow_df = fill_forward(
        df.select(order_col, column, is_null.alias("_gap")),
        [column],
        order_col,
        backfill,
    )
    fill_values_df = materialize(narrow_df.filter("_gap").drop("_gap"))
    filled_df = lookup(df.filter(is_null).drop(column), fill_values_df, [order_col])
    return df.filter(~is_null).unionByName(filled_df)


def _first_last_aggregates(
    first_cols: Sequence[str], last_cols: Sequence[str], order_col: str
) -> list[Column]:
    """Build aggregate expressions for the first and last non-null value of each column."""
    return [
        F.expr(
            f"{agg_func}({name}, {order_col}) FILTER (WHERE {name} IS NOT NULL) AS _{prefix}_{i}"
        )
        for agg_func, prefix, names in (
            ("min_by", "first", first_cols),
            ("max_by", "last", last_cols),
        )
        for i, name in enumerate(names)
    ]


def _compute_carry_in_values(
    blocks_df: DataFrame, num_columns: int, backfill: bool, id_bits: int
) -> DataFrame:
    """Compute the value that each column carries into the start of each block.

    Block IDs have ``id_bits`` bits. If there are too many blocks for a single-partition window,
    they are grouped into parent blocks, whose carry-in values are computed recursively.
    """
    blocks_df = materialize_for_join(blocks_df)
    first_cols, last_cols = (
        [f"_{prefix}_{i}" for i in range(num_columns)] for prefix in ("first", "last")
    )
    if id_bits <= _BLOCK_BITS or is_small(blocks_df):
        window = "ORDER BY _block"
        first_values = [
            f"first({name}, true) OVER ({window} {_ALL_ROWS_FRAME})"
            for name in first_cols
        ]
        fallbacks = first_values if backfill else ["NULL"] * num_columns
    else:
        window = "PARTITION BY _parent ORDER BY _block"
        blocks_df = blocks_df.withColumn("_parent", F.shiftright("_block", _BLOCK_BITS))
        parents_df = blocks_df.groupBy("_parent").agg(
            *_first_last_aggregates(first_cols, last_cols, "_block")
        )
        parents_df = parents_df.withColumnRenamed("_parent", "_block")
        parent_carry_in_df = _compute_carry_in_values(
            parents_df, num_columns, backfill, id_bits - _BLOCK_BITS
        )
        fallbacks = [f"_outside_{i}" for i in range(num_columns)]
        blocks_df = blocks_df.join(
            parent_carry_in_df.toDF("_parent", *fallbacks), "_parent"
        )
    prev_values = [
        f"last({name}, true) OVER ({window} {_PRECEDING_ROWS_FRAME})"
        for name in last_cols
    ]
    carry_in_exprs = [
        f"coalesce({prev_values[i]}, {fallbacks[i]}) AS _inherited_{i}"
        for i in range(num_columns)
    ]
    return blocks_df.selectExpr("_block", *carry_in_exprs)


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start``. ``order_by`` must define a total order.

    Rows are range-sorted across tasks and materialized with their index within each partition.
    Only the partition sizes are collected, to convert these indices into global row numbers.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    local_row_number = F.expr(f"({quoted(output_col)} & {2**_ROW_BITS - 1}) + {start}")
    if is_small(sorted_df) and len(sorted_df.inputFiles()) <= 1:
        return sorted_df.withColumn(output_col, local_row_number)

    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    last_partition = max(partition_sizes, default=0)
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(last_partition)), initial=0
    )
    offset_array = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    return sorted_df.withColumn(
        output_col, F.get(offset_array, partition_id) + local_row_number
    )


def add_dense_rank_desc(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the global dense rank of ``column``, with the highest value ranked 1 and nulls last."""
    sort_order = F.desc_nulls_last(column)
    if is_small(df):
        return df.withColumn(
            output_col, F.dense_rank().over(Window.orderBy(sort_order))
        )
    ranks_df = add_row_number(df.select(column).distinct(), [sort_order], output_col)
    return lookup(
        df,
        ranks_df.withColumn(output_col, F.col(output_col).cast("int")),
        [column],
        null_safe=True,
    )
