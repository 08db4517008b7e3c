"""Tests for the silver job and ``quick_clean``, using hand-computed expected results."""

import math

import pytest

from immolake.plans.cleaning import queries
from immolake.plans.cleaning.exploratory import export_quick_clean, quick_clean
from immolake.plans.cleaning.silver import (
    clean_listings,
    distinct_listings,
    load_silver,
)
from immolake.plans.duckdb_terms import (
    NUMERIC_COLUMNS,
    expand_template,
    parse_number_sql,
)
from immolake.plans.ingest.duckdb_sql import BRONZE_LOAD
from immolake.schema import SILVER_COLUMNS, SILVER_TABLE
from immolake.sources.csv_files import read_csv, write_csv
from immolake.sources.tables import read_table
from tests import worked_example
from tests.compare import assert_same_rows, fetch_rows

DEFAULT_LISTING = {
    "date_publication": "2024-01-15",
    "ville": "Rabat",
    "quartier": "Agdal",
    "type_bien": "villa",
    "transaction": "vente",
    "prix": "9000",
    "surface": "90",
    "nb_chambres": "2",
    "nb_salles_bain": "1",
    "etage": "1",
    "annee_construction": "2000",
}


@pytest.fixture
def raw(spark, folder_of):
    return lambda rows: read_table(spark, folder_of(stg_annonces=rows), "stg_annonces")


def build_listings_with_overrides(**overrides_by_id):
    """Build 20 default listings, plus one per keyword argument (listing ID to column overrides)."""
    all_overrides = {**{f"plain{i}": {} for i in range(20)}, **overrides_by_id}
    return [
        {**DEFAULT_LISTING, "row_id": i, "annonce_id": listing_id, **overrides}
        for i, (listing_id, overrides) in enumerate(all_overrides.items())
    ]


def collect_by_id(df):
    return {row.annonce_id: row for row in df.collect()}


def get_true_flags(row):
    return {name for name, value in row.asDict().items() if value is True}


def test_load_silver_matches_worked_example(store, raw):
    load_result = load_silver(store, raw(worked_example.build_raw_rows()))
    silver = collect_by_id(store.read(SILVER_TABLE))

    def format_columns(*names):
        return {
            listing_id: " ".join(str(row[name]) for name in names)
            for listing_id, row in silver.items()
        }

    assert format_columns(
        "date_publication", "ville", "quartier", "type_bien", "transaction"
    ) == {
        "L01": "2024-01-15 casablanca Maarif appartement vente",
        "L02": "2024-01-15 casablanca Anfa appartement vente",
        "L03": "2024-01-15 casablanca Anfa appartement vente",
        "L04": "2024-02-10 fes unknown appartement location",
        "L05": "2024-02-20 fes unknown appartement location",
        "L07": "2024-04-05 fes unknown appartement location",
        "L08": "2025-01-10 rabat Souissi villa vente",
        "L09": "2025-01-25 rabat Souissi villa vente",
    }
    features = ("age_estime", "prix_par_m2", "categorie_surface", "categorie_prix")
    assert format_columns(
        "nb_chambres", "nb_salles_bain", "etage", "annee_construction", *features
    ) == {
        "L01": "2 1 2 2010 16 10000.0 petit moyen",
        "L02": "3 2 3 2005 21 8000.0 moyen haut_standing",
        "L03": "2 1 2 2005 21 10000.0 moyen haut_standing",
        "L04": "1 1 1 2031 0 250.0 petit economique",
        "L05": "2 0 1 2000 26 88.89 moyen moyen",
        "L07": "1 1 0 1995 31 100.0 petit economique",
        "L08": "6 4 0 2020 6 15000.0 grand luxe",
        "L09": "4 3 0 2015 11 15000.0 grand luxe",
    }
    assert {
        listing_id: get_true_flags(row)
        for listing_id, row in silver.items()
        if get_true_flags(row)
    } == {
        "L04": {"suspicious_price", "suspicious_surface", "is_anomaly"},
        "L05": {"logic_anomaly", "prix_par_m2_broken", "is_anomaly"},
        "L07": {"suspicious_price", "is_anomaly"},
        "L08": {
            "prix_outlier",
            "surface_outlier",
            "nb_chambres_outlier",
            "luxury",
            "is_anomaly",
        },
    }
    assert {name: count for name, count in load_result.metrics.items() if count} == {
        "duplicates_removed": 1,
        "rows_dropped": 2,
        "anomalies": 4,
        "broken_unit_prices": 1,
        "future_builds": 1,
    }


def test_clean_listings_handles_each_data_quality_issue(raw):
    rows = build_listings_with_overrides(
        high_floor={"etage": "40"},
        no_area={"surface": "0"},
        no_price={"prix": None},
        no_city={"ville": None, "quartier": None, "etage": None},
        no_neighbours={"ville": "Oujda", "nb_chambres": None},
        cheap_without_known_rents={"transaction": None, "prix": "1"},
    )
    silver = collect_by_id(clean_listings(distinct_listings(raw(rows))))

    assert (get_true_flags(silver["plain0"]), silver["plain0"].categorie_prix) == (
        set(),
        "economique",
    )
    assert get_true_flags(silver["high_floor"]) == {"etage_outlier", "is_anomaly"}
    assert get_true_flags(silver["no_area"]) == {
        "surface_outlier",
        "suspicious_surface",
        "is_anomaly",
    }
    assert (silver["no_area"].prix_par_m2, silver["no_area"].categorie_surface) == (
        None,
        None,
    )
    assert (get_true_flags(silver["no_price"]), silver["no_price"].categorie_prix) == (
        set(),
        None,
    )
    assert (silver["no_city"].quartier, silver["no_city"].etage) == (None, None)
    assert silver["no_neighbours"].nb_chambres is None
    assert "cheap_without_known_rents" not in silver


def test_broken_unit_price_alone_is_not_an_anomaly_and_invalid_date_stays_null(raw):
    rows = [
        {**DEFAULT_LISTING, "row_id": 1, "surface": "91", "date_publication": "hier"}
    ]
    [row] = clean_listings(distinct_listings(raw(rows))).collect()
    assert (get_true_flags(row), row.date_publication, row.quarter) == (
        {"prix_par_m2_broken"},
        None,
        None,
    )


def test_quick_clean_relabels_by_price_and_drops_only_duplicates(raw):
    cleaned = collect_by_id(quick_clean(raw(worked_example.build_raw_rows())))

    # The 0.4 and 0.6 quantiles are 620,000 and 880,000; the tie between labels resolves to rental.
    sale_ids = {
        listing_id for listing_id, row in cleaned.items() if row.transaction == "vente"
    }
    assert (len(cleaned), sale_ids) == (10, {"L02", "L03", "L08", "L09"})
    assert {listing_id for listing_id, row in cleaned.items() if row.prix_outlier} == {
        "L08",
        "L09",
    }
    assert cleaned["L04"].age_estime == -5


def test_quick_clean_differs_from_silver_as_documented(raw):
    rows = build_listings_with_overrides(
        high_floor={"etage": "40"},
        free={"prix": "0"},
        respelled={"annonce_id": "plain0", "etage": "1.0"},
    )
    cleaned_df = quick_clean(raw(rows))
    assert cleaned_df.count() == len(rows) - 1
    listings = collect_by_id(cleaned_df)
    assert get_true_flags(listings["high_floor"]) == {"etage_outlier"}
    assert listings["free"].categorie_prix is None


def test_exploration_export_contains_every_distinct_source_listing(spark, rough_dir):
    cleaned_df = queries.exploratory_clean(spark, rough_dir)
    typed_sql = f"SELECT * REPLACE ({expand_template(parse_number_sql('#') + ' AS #', NUMERIC_COLUMNS)}) FROM ({BRONZE_LOAD})"
    dedup_sql = f"SELECT min(row_id) AS first_id, * EXCLUDE (row_id) FROM ({typed_sql}) GROUP BY ALL"

    assert cleaned_df.columns == [
        x for x in SILVER_COLUMNS if x not in ("prix_par_m2_broken", "day")
    ]
    labels = dict(cleaned_df.select("row_id", "transaction").collect())
    assert sorted(labels) == sorted(
        row["first_id"] for row in fetch_rows(rough_dir, dedup_sql)
    )
    assert set(labels.values()) == {"vente", "location"}


def test_export_quick_clean_keeps_fractional_bathrooms_and_logs_summary(
    store, tmp_path, caplog
):
    lines = [
        "annonce_id,ville,type_bien,nb_salles_bain",
        "A,Fès,villa,1",
        "A,Fès,villa,1.0",
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join([*lines, "B,Fès,villa,2", "C,Fès,villa,"])
    )
    with caplog.at_level("INFO", "immolake"):
        cleaned_df = export_quick_clean(store, str(tmp_path / "in.csv"))
    bathrooms = dict(cleaned_df.select("annonce_id", "nb_salles_bain").collect())
    assert bathrooms == {"A": 1, "B": 2, "C": 1.5}
    assert "removed 1 duplicates" in caplog.text and "'prix': 3" in caplog.text


def test_csv_round_trip_preserves_edge_case_strings_and_doubles(spark, table, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "#",
        "null",
        "\0",
        "é,🏠 ",
    ]
    doubles = [None, math.inf, -math.inf, math.nan, 5e-324, 0.1 + 0.2, 1e308] * 2
    df = table("text string, x double", zip(texts, doubles))
    write_csv(df, str(tmp_path / "out"))
    reloaded_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert_same_rows(reloaded_df.collect(), zip(texts, doubles))
