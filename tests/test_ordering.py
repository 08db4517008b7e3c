"""Test global ordering operators, which avoid a single-partition sort, against plain Python."""

import random

import pytest

from immolake.operators.ordering import (
    fill_forward,
    fill_forward_column,
    add_row_number,
    add_dense_rank_desc,
)
from immolake.session import temporary_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def fill_nulls(values, backfill):
    current = (
        next((value for value in values if value is not None), None)
        if backfill
        else None
    )
    return [current := (current if value is None else value) for value in values]


@pytest.mark.parametrize("backfill", [False, True])
def test_fill_forward_fills_gaps_of_any_size(table, any_size, backfill):
    rng = random.Random(3)
    random_ids = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(2, 63) for _ in range(4)
    }
    ids = sorted({-(2**63), 2**63 - 1, *random_ids})
    common = [None, *(rng.choice([None, None, str(row_id)]) for row_id in ids[1:])]
    rare = [index if index in (40, 41, 200) else None for index in range(len(ids))]
    df = table("id bigint, common string, rare int, never int", zip(ids, common, rare))

    result_df = fill_forward(df, ["common", "rare", "never"], "id", backfill)

    expected = zip(
        ids, fill_nulls(common, backfill), fill_nulls(rare, backfill), [None] * len(ids)
    )
    assert sorted(result_df.select(*df.columns).collect()) == list(expected)
    rare_filled_df = fill_forward_column(df, "rare", "id", backfill).drop("never")
    assert sorted(rare_filled_df.collect()) == list(
        zip(ids, common, fill_nulls(rare, backfill))
    )


def test_row_numbers_are_consecutive_across_partitions(spark, table):
    names = [f"{number * 37 % 500:03d}" for number in range(500)]
    with temporary_settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_number(
            table("name string", zip(names)), ["name"], "key", start=2**40
        )
    assert len(numbered_df.inputFiles()) > 1
    assert dict(numbered_df.collect()) == {name: 2**40 + int(name) for name in names}


def test_add_row_number_handles_empty_input(table, any_size):
    assert add_row_number(table("name string", []), ["name"], "key").collect() == []


def test_dense_rank_ranks_ties_equally_and_nulls_last(table, any_size):
    df = table(
        "name string, score double", [("a", 2.0), ("b", None), ("c", 9.0), ("d", 9.0)]
    )
    ranked_df = add_dense_rank_desc(df, "score", "rank").select("name", "rank")
    assert ranked_df.dtypes[1] == ("rank", "int")
    assert dict(ranked_df.collect()) == {"c": 1, "d": 1, "a": 2, "b": 3}
