"""End-to-end tests that invoke the CLI as a scheduler would."""

import logging

import pytest

from immolake.cli import main
from immolake.plans.cleaning.exploratory import EXPLORATION_EXPORT
from immolake.plans.market.dashboards import MEASURES_TABLE
from immolake.schema import BRONZE_TABLE, SILVER_TABLE
from immolake.sources.database import Database
from tests import worked_example
from tests.compare import csv_rows


@pytest.fixture(autouse=True)
def restore_log_level():
    """Restore the log level, which ``main`` sets process-wide, so it does not leak into later tests."""
    logger = logging.getLogger("immolake")
    original_level = logger.level
    yield
    logger.setLevel(original_level)


@pytest.fixture
def run(store, capsys):
    def run_command(*args):
        main(["--store", store.root, *args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "inbox").mkdir()
    return worked_example.write(tmp_path / "inbox")


def test_layers_run_individually_and_populate_dashboards(store, run, delivery):
    run("init")
    run("bronze", delivery)
    run("silver", "--as-of-year", "2040")
    run("gold", "--strict")
    assert (
        store.read(SILVER_TABLE).filter("annonce_id = 'L01'").first().age_estime == 30
    )
    assert "anomaly_pct" in run("validate")

    run("dashboards", "--by", "ville", "--grain", "year", "--slicer", "year", "2024")
    shares_df = store.read(MEASURES_TABLE).select("ville", "listings", "market_share")
    assert sorted(shares_df.collect()) == [("casablanca", 3, 0.5), ("fes", 3, 0.5)]
    run("dashboards", "--by", "ville", "--grain", "none")
    assert sum(row.listings for row in store.read(MEASURES_TABLE).collect()) == 8

    by_price_desc_sql = (
        "FROM fact_annonces JOIN dim_date USING (date_id) ORDER BY prix DESC"
    )
    assert "2025-01-10" in run(
        "sql", f"SELECT date_publication {by_price_desc_sql}", "--rows", "1"
    )

    store.replace(SILVER_TABLE, store.read(SILVER_TABLE).replace("L01", "L02"))
    with pytest.raises(SystemExit, match="load refused"):
        run("gold", "--strict")
    with pytest.raises(SystemExit, match="validation failed"):
        run("validate")

    run("reset")
    assert store.tables("gold") == []
    assert "superseded" in run("status")


def test_refresh_and_publish_load_source_data_into_database(
    spark, run, delivery, tmp_path
):
    database = Database.embedded(spark, "command_line")
    assert "flat export" in run(
        "--flat-export", str(tmp_path / "flat"), "refresh", delivery
    )
    assert len(csv_rows(tmp_path / "flat")) == 8
    run("publish", database.url)
    assert database.read("subdim_ville").count() == 3


def test_live_table_updates_as_files_are_ingested_into_bronze(
    store, run, delivery, tmp_path
):
    for day in ("monday", "tuesday"):
        (tmp_path / "inbox" / f"{day}.csv").write_text(f"titre\nalways\n{day}\n")
        run("watch", str(tmp_path / "inbox"))
        run("stream", "deduplicate")
    assert store.read(BRONZE_TABLE).count() == 11 + 4
    assert store.read("live.distinct_listings").count() == 10 + 3


def test_profile_and_explore_run_without_loading_bronze(store, run, delivery):
    assert "repeated rows: 1" in run("profile", delivery)
    run("explore", delivery)
    assert len(csv_rows(store.location(EXPLORATION_EXPORT))) == 10
    assert store.tables("bronze") == []
