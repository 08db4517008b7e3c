"""Tests for warehouse loading, quarantine, validation, upserts and publishing."""

import uuid
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from immolake.plans.ingest.refresh import run_full_refresh
from immolake.plans.warehouse import gold, queries, validation
from immolake.plans.warehouse.star import Star
from immolake.schema import SILVER_TABLE
from immolake.sources.database import Database
from immolake.sources.store import Store
from immolake.sources.tables import read_table
from tests import worked_example
from tests.compare import csv_rows


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a store with all layers of the worked example. Tests must not modify it."""
    folder = tmp_path_factory.mktemp("loaded")
    store = Store(spark, str(folder / "store"))
    run_full_refresh(store, worked_example.write(folder))
    return store


@pytest.fixture
def silver(loaded):
    return loaded.read(SILVER_TABLE)


@pytest.fixture
def database(spark):
    return Database.embedded(spark, uuid.uuid4().hex)


def override_listing_values(df, listing_id, **overrides):
    """Override column values for one listing with the given SQL expressions."""
    condition = f"annonce_id = '{listing_id}'"
    return df.withColumns(
        {name: F.expr(f"if({condition}, {x}, {name})") for name, x in overrides.items()}
    )


def get_failed_checks(silver, star):
    checks = validation.run_checks(silver, star).collect()
    assert len(checks) == 50
    return {
        (check.family, check.subject): check.observed
        for check in checks
        if not check.passed
    }


def test_invalid_rows_are_quarantined_with_reason(store, silver):
    df = override_listing_values(silver, "L01", date_publication="NULL")
    df = override_listing_values(df, "L02", surface="1e9")
    df = override_listing_values(df, "L03", annonce_id="'L02'")
    df = override_listing_values(df, "L05", annonce_id="'L04'")

    result = gold.load_gold(store, df.drop("logic_anomaly"))

    assert (result.rows, result.metrics) == (5, {"rows_set_aside": 3})
    assert sorted(store.read(gold.QUARANTINE_TABLE).drop("row_id").collect()) == [
        ("L01", "null_date_publication"),
        ("L02", "huge_surface"),
        ("L04", "repeated_annonce_id"),
    ]


def test_luxury_priority_drops_listing_sharing_luxury_category(store, silver):
    gold.load_gold(store, silver, luxury_priority=True)
    exported_ids = {
        row["annonce_id"] for row in csv_rows(store.location(gold.FLAT_EXPORT))
    }
    assert {row.annonce_id for row in silver.collect()} - exported_ids == {"L09"}


def test_valid_warehouse_passes_all_checks(loaded, silver):
    assert validation.report_validation_result(
        validation.run_checks(silver, Star.from_store(loaded))
    )


def test_invalid_silver_data_fails_expected_checks(loaded, silver):
    df = override_listing_values(
        silver.drop("age_estime"), "L01", prix="-1", surface="0"
    )
    df = override_listing_values(df, "L02", annonce_id="NULL").filter(
        "annonce_id IS DISTINCT FROM 'L03'"
    )
    assert get_failed_checks(df, Star.from_store(loaded)) == {
        ("columns", "age_estime"): 1,
        ("not_positive", "prix"): 1,
        ("not_positive", "surface"): 1,
        ("negative", "prix"): 1,
        ("duplicates", "annonces_clean"): 1,
        ("volume", "fact_annonces"): 8,
    }


def test_invalid_gold_data_fails_expected_checks(loaded, silver):
    star = Star.from_store(loaded)
    facts_df = override_listing_values(star.facts, "L01", date_id="NULL", bien_id="99")
    empty_dim_df = star.table("dim_transaction").limit(0)
    star = star.replacing("fact_annonces", facts_df).replacing(
        "dim_transaction", empty_dim_df
    )
    assert get_failed_checks(silver, star) == {
        ("nulls", "date_id"): 1,
        ("orphans", "bien_id"): 1,
        ("orphans", "transaction_id"): 8,
        ("volume", "dim_transaction"): 0,
    }
    assert not validation.report_validation_result(validation.run_checks(silver, star))


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (queries.location_dimension, "dim_localisation subdim_quartier subdim_ville"),
        (queries.anomaly_dimension, "dim_anomalies subdim_anomalie_detail"),
    ],
)
def test_dimension_is_stored_with_subdimensions(spark, store, rough_dir, query, tables):
    query(spark, rough_dir, store)
    assert store.tables("gold") == [f"gold.{name}" for name in tables.split()]


def test_export_matches_flattened_rows(spark, store, rough_dir):
    rows = queries.flat_export(spark, rough_dir, store).collect()
    expected = [
        tuple("" if value is None else str(value).lower() for value in row)
        for row in rows
    ]
    exported = csv_rows(store.location(gold.FLAT_EXPORT))
    assert Counter(tuple(map(str.lower, row.values())) for row in exported) == Counter(
        expected
    )


def test_inferred_export_schema_matches_warehouse(spark, rough_dir):
    flat_df = Star.from_folder(spark, rough_dir).flatten()
    rows = flat_df.collect()
    null_counts = {
        name: sum(row[name] in (None, "") for row in rows) for name in flat_df.columns
    }
    expected = {
        (name, "double" if "decimal" in dtype else dtype, null_counts[name])
        for name, dtype in flat_df.dtypes
    }
    profile_df = queries.flat_export_profile(spark, rough_dir)
    assert (
        set(profile_df.select("column_name", "data_type", "nulls").collect())
        == expected
    )


def test_location_upsert_is_idempotent(spark, store, rough_dir):
    first = queries.location_dimension_upsert(spark, rough_dir, store).collect()
    second = queries.location_dimension_upsert(spark, rough_dir, store).collect()
    assert sorted(row[:3] for row in first) == sorted(row[:3] for row in second)
    assert sorted(store.read(queries.MERGED_LOCATION_TABLE).collect()) == sorted(
        row[:3] for row in first
    )
    assert any(row.is_new for row in first) and not any(row.is_new for row in second)


def test_fact_upsert_is_idempotent(spark, store, rough_dir, caplog):
    first = queries.fact_upsert(spark, rough_dir, store).drop("action").collect()
    assert Counter(store.read(queries.MERGED_FACT_TABLE).collect()) == Counter(first)
    second = queries.fact_upsert(spark, rough_dir, store).collect()
    assert Counter(store.read(queries.MERGED_FACT_TABLE).collect()) == Counter(first)
    assert {row.action for row in second} == {"kept", "updated"}
    assert "without a dimension row" in caplog.text


def test_reconciliation_accounts_for_price_rounding(spark, folder_of):
    prices = {"half": 250000.625, "more": 250000.624, "huge": 1e300}
    folder = folder_of(
        annonces_clean=[
            {"row_id": 1, "annonce_id": key, "prix": x} for key, x in prices.items()
        ],
        fact_annonces=[
            {"annonce_id": key, "prix": Decimal("250000.63")} for key in prices
        ],
    )
    mismatches_df = queries.silver_gold_reconciliation(spark, folder).select(
        "annonce_id", "status"
    )
    assert dict(mismatches_df.collect()) == {
        "more": "price_differs",
        "huge": "price_differs",
    }


def test_each_fact_file_is_sorted_by_date_id(loaded):
    for path in Star.from_store(loaded).facts.inputFiles():
        date_ids = pq.read_table(path)["date_id"].to_pylist()
        assert date_ids == sorted(date_ids)


def test_outlier_key_does_not_skew_read_partitions(spark, database):
    df = spark.range(800).selectExpr(
        "id", "if(id = 0, NULL, if(id = 1, 1e15::long, id)) AS key"
    )
    database.replace("numbers", df, "id")
    partition_ids = (
        database.read("numbers", "key", df).select(F.spark_partition_id()).collect()
    )
    assert len(partition_ids) == 800 and max(Counter(partition_ids).values()) < 150


def test_table_round_trips_through_database(spark, rough_dir, database):
    raw_df = read_table(spark, rough_dir, "stg_annonces").drop("loaded_at")
    database.replace("raw_listings", raw_df, "row_id")
    assert set(database.read("raw_listings", split_by="row_id").collect()) == set(
        raw_df.collect()
    )


def test_duplicates_from_task_retry_are_not_published(spark, database, monkeypatch):
    database.replace("numbers", spark.range(2), "id")
    original_append = database.append
    write_counts = iter([2, 1])

    def append_with_duplicates(*args):
        for _ in range(next(write_counts)):
            original_append(*args)

    monkeypatch.setattr(database, "append", append_with_duplicates)
    assert database.replace("numbers", spark.range(5), "id") == 5
    assert sorted(database.read("numbers", split_by="id").collect()) == list(
        zip(range(5))
    )
