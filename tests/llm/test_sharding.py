"""Tests for the seeded permutation, shard assignment and shard output files."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from immolake.llm.sharding import assign_shards, shuffled_position, write_shards
from tests.compare import assert_same_rows


def collect_shuffled_positions(spark, count, seed=0):
    ids_df = spark.range(count, numPartitions=1)
    return [
        row[0]
        for row in ids_df.select(shuffled_position(F.col("id"), count, seed)).collect()
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 7, 64, 65, 1000, 10_101])
def test_shuffled_positions_form_a_permutation(spark, count):
    assert sorted(collect_shuffled_positions(spark, count)) == list(range(count))


def test_shuffled_order_is_uncorrelated_with_input_and_other_seeds(spark):
    first = np.array(collect_shuffled_positions(spark, 5000))
    second = np.array(collect_shuffled_positions(spark, 5000, seed=1))
    correlations = np.corrcoef([np.arange(5000), first, np.roll(first, 1), second])
    assert np.abs(correlations - np.eye(4)).max() < 0.05
    assert np.bincount(first[:800] % 8).min() > 70


def test_positions_stay_in_range_for_billions_of_rows(spark):
    count = 30_000_000_001
    tail_df = spark.range(count - 2000, count).select(
        shuffled_position(F.col("id"), count)
    )
    positions = {row[0] for row in tail_df.collect()}
    assert len(positions) == 2000 and 0 <= min(positions) and max(positions) < count


def test_shards_are_balanced_contiguous_and_deterministic_with_ties(documents):
    rows = [(i // 3, f"text {i}") for i in range(90)] + [(None, None), (7, "same")] * 5
    sharded_rows = assign_shards(documents(rows), 8).collect()

    assert sorted(row.slot * 8 + row.shard for row in sharded_rows) == list(range(100))
    assert_same_rows([row[:2] for row in sharded_rows], rows)
    assert_same_rows(
        assign_shards(documents(rows[::-1]).repartition(5), 8).collect(), sharded_rows
    )


def test_shard_files_are_sorted_by_slot(documents, tmp_path):
    texts = ["x" * 1_000_000, "", *map(str, range(48))]
    write_shards(assign_shards(documents(enumerate(texts)), 3), str(tmp_path / "out"))
    shards = [
        [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        for shard_dir in sorted((tmp_path / "out").glob("shard=*"))
    ]
    assert [[row["slot"] for row in rows] for rows in shards] == [
        [*range(n)] for n in (17, 17, 16)
    ]
    assert sorted(row["text"] for rows in shards for row in rows) == sorted(texts)
