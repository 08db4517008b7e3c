"""Deterministically shuffle rows into shards by applying a Feistel network to their row numbers.

The network (Black and Rogaway, CT-RSA 2002) permutes a domain of height * width integers, only
slightly larger than the row count. Out-of-range values are permuted again until they are in range
(cycle walking). This avoids sorting by a random key and numbering rows within each shard.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.frames import restore_columns, stash_columns
from immolake.operators.ordering import add_row_number

_PERMUTATION_ROUNDS = 8


def shuffled_position(row_number: Column, num_rows: int, seed: int = 0) -> Column:
    """Map ``row_number`` to its position in a seeded permutation of ``range(num_rows)``."""
    height = isqrt(max(num_rows, 1) - 1) + 1
    width = -(-max(num_rows, 1) // height)

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        left = F.call_function("div", value, F.lit(width))
        right = value % width
        round_hash = F.pmod(F.xxhash64(F.lit(seed), round_number, right), F.lit(height))
        return right * height + (left + round_hash) % height

    def permute(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), value, apply_feistel_round
        )

    def cycle_walk(value: Column) -> Column:
        # Cycle walking visits each out-of-range value at most once, which bounds the step count.
        steps = F.array_repeat(F.lit(True), height * width - num_rows)
        in_range_value = F.aggregate(
            steps,
            value,
            lambda acc, _: F.when(acc < num_rows, acc).otherwise(permute(acc)),
        )
        return F.when(value < num_rows, value).otherwise(in_range_value)

    return F.transform(F.array(permute(row_number.cast("long"))), cycle_walk)[0]


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Shard sizes differ by at most one row. The result depends on the data and the seed, not on file
    layout or partitioning. Rows are numbered by ``key`` (nulls first), with a row hash as the
    tiebreaker; duplicate rows each get their own slot. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = stash_columns(df, key=key)
    hashable_columns = [
        name
        for name, dtype in keyed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    keyed_df = add_row_number(
        keyed_df, ["key", F.xxhash64(*hashable_columns)], "number", start=0
    )
    keyed_df = keyed_df.withColumn(
        "position", shuffled_position(F.col("number"), keyed_df.count(), seed)
    )
    shard = F.expr(f"int(position % {num_shards})")
    slot = F.expr(f"position div {num_shards}")
    return restore_columns(keyed_df, df, shard=shard, slot=slot)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Multiple tasks may write to one shard. Reading its files in filename order yields rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
