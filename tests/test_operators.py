"""Unit tests for deduplication, imputation, outliers, joins, constraints and row selection."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from immolake.operators import dedup, impute, joins, outliers, profile, select
from immolake.plans.profiling.queries import seeded_sample
from immolake.sources.tables import read_table


def test_distinct_rows_keeps_first_position_and_distinguishes_null_from_empty(table):
    df = table("id int, x string", [(4, None), (2, None), (3, ""), (1, "a"), (5, "A")])
    actual = dedup.distinct_rows(df, ["x"], "id").collect()
    assert set(actual) == {(None, 2, 2), ("", 3, 1), ("a", 1, 1), ("A", 5, 1)}
    assert profile.count_duplicates(df.select("x")) == 1


def test_deduplicate_by_key_keeps_latest_row_including_nulls(table):
    df = table(
        "key string, version int, x int", [("a", 1, 10), ("a", 2, None), (None, 1, 5)]
    )
    latest_df = dedup.last_per_key(df, ["key"], "version")
    assert set(latest_df.collect()) == {("a", 2, None), (None, 1, 5)}


def test_impute_mode_breaks_ties_by_smallest_value_and_skips_null_keys(table, any_size):
    rows = [("a", "y"), ("a", "x"), ("a", None), ("a", None), ("b", None)]
    rows += [(None, "z"), (None, None)]
    imputed_df = impute.impute_mode(
        table("key string, x string", rows), "x", ["key"], default="?"
    )
    expected = {
        ("a", "x"): 3,
        ("a", "y"): 1,
        ("b", "?"): 1,
        (None, "z"): 1,
        (None, None): 1,
    }
    assert Counter(imputed_df.collect()) == expected


def test_imputation_without_keys_uses_global_statistic(table):
    df = table("x double", [(1.0,), (1.0,), (4.0,), (9.0,), (None,)])
    assert sorted(row.x for row in impute.impute_mode(df, "x").collect()) == [
        1,
        1,
        1,
        4,
        9,
    ]
    assert sorted(row.x for row in impute.impute_median(df, ["x"]).collect()) == [
        1,
        1,
        2.5,
        4,
        9,
    ]


def test_impute_median_uses_group_median_per_column(table, any_size):
    rows = [("a", 2.0, None), ("a", 3.0, 7.0), ("a", None, None), ("b", None, None)]
    df = table("key string, x double, y double", rows)
    imputed_df = impute.impute_median(df, ["x", "y"], ["key"])
    assert set(imputed_df.collect()) == {
        ("a", 2, 7),
        ("a", 3, 7),
        ("a", 2.5, 7),
        ("b", None, None),
    }


def test_values_on_iqr_bounds_are_not_outliers(table):
    # The quartiles are 10 and 20, so the 1.5 * IQR bounds are -5 and 35.
    values = [-6.0, -5.0, 10.0, 12.0, 15.0, 18.0, 20.0, 35.0, 36.0, None]
    df = table("x double, kind string", [(value, "all") for value in values])
    flags = dict(outliers.flag_group_outliers(df, "x", ["kind"]).drop("kind").collect())
    assert flags == {value: value in (-6, 36) for value in values}


def test_outliers_are_flagged_per_group(table, any_size):
    rents = [("rent", float(price)) for price in (10, 11, 12, 13, 500)]
    sales = [("sale", float(price)) for price in (490, 500, 510, 520)]
    df = table("kind string, x double", [*rents, *sales, (None, 1e9)])
    flagged_df = outliers.flag_group_outliers(df, "x", ["kind"])
    assert flagged_df.filter("x_outlier").collect() == [("rent", 500, True)]
    assert flagged_df.filter("NOT x_outlier").count() == 9


def test_null_keys_match_only_in_null_safe_lookup(table, any_size):
    df = table("key int", [(1,), (None,)])
    lookup_df = table("key int, name string", [(None, "none")])
    assert set(joins.lookup(df, lookup_df, ["key"]).collect()) == {
        (1, None),
        (None, None),
    }
    joined_df = joins.lookup(df, lookup_df, ["key"], null_safe=True)
    assert set(joined_df.collect()) == {(1, None), (None, "none")}


def test_recode_maps_large_low_cardinality_column_via_lookup(spark):
    df = spark.range(3_000_000).selectExpr("nullif(id % 3, 0) AS x", "id")
    recoded_df = joins.recode(df, "x", lambda x: F.coalesce(F.col(x) * 10, F.lit(-1)))
    assert recoded_df.columns == ["x", "id"] and recoded_df.inputFiles()
    assert dict(recoded_df.groupBy("x").count().collect()) == dict.fromkeys(
        [-1, 10, 20], 1_000_000
    )


def test_find_orphan_keys_ignores_null_keys_even_with_empty_dimension(table):
    fact_df = table("key int", [(1,), (None,)])
    assert joins.find_orphan_keys(
        fact_df, {"key": table("key int", [])}, keep=[]
    ).collect() == [("key", 1)]


def test_sample_depends_on_seed_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        df = spark.range(1000).repartition(num_partitions)
        return select.sample_rows(df, 15, "id", seed).collect()

    sampled_rows = collect_sample(1, seed=42)
    assert [row.draw for row in sampled_rows] == list(range(1, 16))
    assert len({row.id for row in sampled_rows}) == 15
    assert sampled_rows == collect_sample(7, seed=42) != collect_sample(7, seed=43)


def test_sample_is_uniform_and_capped_at_table_size(spark):
    sampled_rows = select.sample_rows(spark.range(10_000), 2000, "id", 42).collect()
    assert all(
        420 < count < 580
        for count in Counter(row.id // 2500 for row in sampled_rows).values()
    )
    assert select.sample_rows(spark.range(3), 15, "id", 42).count() == 3


def test_sampled_listings_are_unchanged_raw_rows(spark, rough_dir):
    raw_rows = set(
        read_table(spark, rough_dir, "stg_annonces").drop("loaded_at").collect()
    )
    sampled_rows = set(seeded_sample(spark, rough_dir).drop("draw").collect())
    assert len(sampled_rows) == 15 and sampled_rows <= raw_rows


def test_rows_at_minimum_returns_all_ties(table):
    df = table("id int, x double", [(1, -2.0), (2, None), (3, -2.0), (4, 0.0)])
    assert sorted(select.rows_at_minimum(df, "x").collect()) == [(1, -2, 2), (3, -2, 2)]
    assert select.rows_at_minimum(df.filter("x IS NULL"), "x").collect() == []


def test_mean_and_stddev_do_not_overflow_on_large_values(table):
    df = table(
        "a double, b double, c double", [(1e200, 1e308, 0.0), (-1e200, 1e308, 0.0)]
    )
    actual = {
        row[0]: row[2:4]
        for row in profile.describe_numeric_columns(df, df.columns).collect()
    }
    assert actual == {
        "a": (0, pytest.approx(2**0.5 * 1e200)),
        "b": (1e308, 0),
        "c": (0, 0),
    }
