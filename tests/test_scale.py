"""Scalability tests for query plans, data skew and broadcast thresholds."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from immolake.operators import dedup, impute, profile
from immolake.operators.joins import lookup, measured_lookup, stored_row_position
from immolake.operators.ordering import fill_forward, fill_forward_column
from immolake.operators.quantiles import exact_quantiles, pooled_quantiles
from immolake.plans.cleaning import queries as cleaning
from immolake.plans.market import queries as market
from immolake.plans.market.measures import compute_measures
from immolake.plans.market.report import View
from immolake.plans.warehouse import queries as warehouse
from immolake.plans.warehouse.star import Star
from immolake.session import temporary_settings
from immolake.sources.sizing import SMALL_TABLE_SETTING, estimate_input_bytes
from immolake.sources.tables import read_table

ROW_COUNT = 90_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which every third row has the same key."""
    df = spark.range(ROW_COUNT, numPartitions=8)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 'hot', md5(string(id))) AS key", "'same' AS text"
    )


def measure_shuffle_skew(df):
    """Execute ``df`` and return the largest partition's share of bytes in its largest shuffle."""

    def iter_shuffle_sizes(node):
        name = node.getClass().getSimpleName()
        if name == "ShuffleQueryStageExec":
            yield list(node.mapStats().get().bytesByPartitionId())
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in [node.plan()] if name.endswith("QueryStageExec") else children:
            yield from iter_shuffle_sizes(child)

    df.collect()
    partition_sizes = max(
        iter_shuffle_sizes(df._jdf.queryExecution().executedPlan().executedPlan()),
        key=sum,
    )
    return max(partition_sizes) / sum(partition_sizes)


OPERATORS = {
    "distinct_rows": lambda df: dedup.distinct_rows(df, ["key", "text"], "id"),
    "last_per_key": lambda df: dedup.last_per_key(df, ["key"], "id"),
    "group_modes": lambda df: impute.group_modes(df, "id", ["key"]),
    "repeated_keys": lambda df: profile.repeated_keys(df, "key", ["text"], "id"),
    "value_frequencies": lambda df: profile.value_frequencies(df, ["key"]),
    "fill_forward": lambda df: fill_forward(
        df.withColumn("id", df.id * 9), ["key"], "id"
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_hot_key_does_not_skew_shuffle_partitions(skewed, operator):
    assert measure_shuffle_skew(operator(skewed)) < 0.2


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_large_join_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_key, how
):
    df = spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("int(id) AS key", "-id AS value")

    joined_df = lookup(df, lookup_df, ["key"], how, spread_by=stored_row_position())

    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < ROW_COUNT / 5


def test_median_sorts_only_small_fraction_of_large_group(spark, skewed, as_if_large):
    median_df = exact_quantiles(skewed, "id", {"median": 0.5}, ["text"])
    assert median_df.first()["median"] == (ROW_COUNT - 1) / 2
    assert spark.read.parquet(*median_df.inputFiles()).count() < ROW_COUNT / 1000


def test_pooled_medians_replicate_only_small_fraction_of_values(spark, skewed, table):
    memberships = [
        (part, pool) for pool in range(1, 16) for part in range(4) if pool >> part & 1
    ]
    values_df = skewed.selectExpr("id", "int(id % 4) AS part")
    membership_df = table("part int, pool int", memberships)
    medians_df = pooled_quantiles(
        values_df, "id", {"median": 0.5}, membership_df, "pool"
    )
    assert medians_df.filter("pool = 15").first()["median"] == (ROW_COUNT - 1) / 2
    assert spark.read.parquet(*medians_df.inputFiles()).count() < ROW_COUNT / 10


def test_fill_forward_column_shuffles_full_rows_only_for_null_dates(
    spark, data_dir, as_if_large
):
    raw_df = read_table(spark, data_dir, "stg_annonces")
    plan = (
        fill_forward_column(raw_df, "date_publication", "row_id")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    non_null_plan, null_plan = (
        plan.children().apply(branch).toString() for branch in range(2)
    )
    assert (
        not re.findall("Join|Window|Aggregate", non_null_plan)
        and "isnull(date_publication" in null_plan
    )


def test_slicers_apply_before_fact_sized_join_and_date_filter_is_pushed_down(
    spark, data_dir, plan_of
):
    view = View(slicers={"ville": "casablanca", "year": 2024})
    report_df = compute_measures(
        Star.from_folder(spark, data_dir), view, "anomaly_rate"
    )
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    join_keys = re.findall(r"Join \w+, \((\w+)#", plan)
    assert join_keys == ["anomalie_id", "localisation_id", "date_id"]
    assert "GreaterThanOrEqual(date_id" in plan_of(report_df)


def test_flat_export_does_not_recompute_joins(spark, data_dir, plan_of):
    assert "Join" not in plan_of(warehouse.flat_export(spark, data_dir))


def test_lookup_broadcasts_only_within_size_threshold(
    spark, table, skewed, as_if_large, plan_of
):
    lookup_df = table("key string, name string", [("hot", "a")])
    for threshold, is_broadcast in {
        estimate_input_bytes(lookup_df): True,
        estimate_input_bytes(lookup_df) - 1: False,
    }.items():
        with temporary_settings(spark, {SMALL_TABLE_SETTING: str(threshold)}):
            assert (
                "Broadcast" in plan_of(lookup(skewed, lookup_df, ["key"]))
            ) == is_broadcast


@pytest.mark.parametrize(
    "rows, width, is_broadcast", [(3, 10, True), (3000, 10_000, False)]
)
def test_measured_lookup_broadcasts_based_on_in_memory_size(
    table, plan_of, rows, width, is_broadcast
):
    text_df = table(
        "key bigint, text string", [(key, "x" * width) for key in range(rows)]
    )
    nested_df = text_df.selectExpr("key", "struct(text) AS value")
    joined_df = measured_lookup(text_df.select("key"), nested_df, ["key"], "inner")
    assert estimate_input_bytes(text_df) < 100_000
    assert (
        "Broadcast" in plan_of(joined_df)
    ) == is_broadcast and joined_df.count() == rows


@pytest.mark.parametrize(
    "query",
    [
        cleaning.dearest_cities_from_raw,
        cleaning.impute_districts,
        cleaning.anomaly_flags,
        warehouse.orphan_facts,
        warehouse.warehouse_summary,
        market.market_overview,
        market.moving_average_price,
    ],
)
def test_large_table_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, data_dir, as_if_large, plan_of, query
):
    assert not re.findall(
        "Broadcast|Cartesian|EvalPython", plan_of(query(spark, data_dir))
    )


def test_report_prunes_tables_and_columns_and_pushes_down_filters(
    spark, data_dir, plan_of
):
    plan = plan_of(market.monthly_growth(spark, data_dir))
    tables = set(re.findall(r"(\w+)\.parquet", plan))
    assert tables == {"fact_annonces", "dim_date", "dim_localisation"}
    assert (
        "struct<date_id:bigint,localisation_id:bigint,prix_par_m2:decimal(12,2)>"
        in plan
    )
    assert "Or(IsNull(prix_par_m2),GreaterThan(prix_par_m2,0.00))" in plan
