"""Test all 41 measures against a pure-Python reference for several groupings and slicers."""

import calendar
import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from immolake.plans.duckdb_terms import LISTINGS
from immolake.plans.market import queries
from immolake.plans.market.dashboards import DEFAULT_VIEW
from immolake.plans.market.measures import MEASURES, TREND_MEASURES, compute_measures
from immolake.plans.market.report import View
from immolake.plans.warehouse.star import Star
from tests.compare import fetch_rows, same_value

MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def truncate_date(day, grain):
    if grain == "day":
        return day
    return date(day.year, day.month - (day.month - 1) % MONTHS_PER_GRAIN[grain], 1)


def subtract_months(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def mean(rows, column="prix"):
    values = [row[column] for row in rows if row[column] is not None]
    return float(statistics.mean(values)) if values else None


def safe_divide(numerator, denominator):
    return numerator / denominator if numerator is not None and denominator else None


def safe_subtract(left, right):
    return None if None in (left, right) else left - right


def relative_change(current, previous):
    return safe_divide(safe_subtract(current, previous), previous)


def score_groups(rows, attribute, score_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[row[attribute]].append(row)
    return {
        name: score
        for name, group in groups.items()
        if (score := score_fn(group)) is not None
    }


def rank(value, scores):
    return 1 + len(
        {score for score in scores.values() if value is None or score > value}
    )


def top(scores):
    names = sorted(name for name in scores if name is not None)
    return max(names, key=scores.get, default=None)


def expected_measures(listings, calendar_days, view, keys):
    """Compute the expected measures for group ``keys``. Filters are (attribute, values) pairs."""
    filters = [(name, [value]) for name, value in keys.items()]
    filters += [
        (name, x if isinstance(x, list) else [x]) for name, x in view.slicers.items()
    ]

    def filter_rows(*ignored, **overrides):
        active_filters = [
            item for item in filters if item[0] not in (*ignored, *overrides)
        ]
        matched = listings
        for name, values in [
            *active_filters,
            *((name, [value]) for name, value in overrides.items()),
        ]:
            matched = [row for row in matched if row[name] in values]
        return matched

    period = keys["period_start"]
    group_rows = filter_rows()
    market_rows = filter_rows("ville")
    all_time_rows = filter_rows("period_start", "year")

    def get_prior_period_rows(months):
        return [
            row
            for row in all_time_rows
            if row["period_start"] == subtract_months(period, months)
        ]

    def get_rows_to_date(grain):
        return [
            row
            for row in all_time_rows
            if truncate_date(period, grain) <= row["period_start"] <= period
        ]

    window_end = max(
        day for day in calendar_days if truncate_date(day, view.grain) == period
    )
    next_day = window_end + timedelta(1)
    is_month_end = next_day.day == 1
    window_start = (
        subtract_months(next_day, 3)
        if is_month_end
        else subtract_months(window_end, 3) + timedelta(1)
    )
    window_rows = [
        row
        for row in all_time_rows
        if window_start <= row["date_publication"] <= window_end
    ]
    daily_means = score_groups(window_rows, "date_publication", mean).values()
    prices = [row["prix"] for row in group_rows if row["prix"] is not None]
    within_month = view.grain in ("day", "month")
    return {
        "listings": len(group_rows),
        **dict.fromkeys(
            ["mean_prix", "city_mean_prix", "district_mean_prix"], mean(group_rows)
        ),
        "median_prix": float(statistics.median(prices)) if prices else None,
        **dict.fromkeys(
            ["mean_surface", "type_mean_surface"], mean(group_rows, "surface")
        ),
        **dict.fromkeys(
            ["mean_unit_price", "city_mean_unit_price"], mean(group_rows, "prix_par_m2")
        ),
        "cities": len({row["ville"] for row in group_rows} - {None}),
        "districts": len({row["quartier"] for row in group_rows} - {None}),
        "sale_listings": len(filter_rows(transaction="vente")),
        "rental_listings": len(filter_rows(transaction="location")),
        "rental_rate": len(filter_rows(transaction="location")) / len(group_rows),
        "growth": (
            relative_change(
                len(get_rows_to_date("month")), len(get_prior_period_rows(1))
            )
            if within_month
            else None
        ),
        "anomalies": len(filter_rows(is_anomaly=True)),
        "anomaly_rate": len(filter_rows(is_anomaly=True)) / len(group_rows),
        "gap_to_market": safe_subtract(mean(group_rows), mean(market_rows)),
        "clean_mean_unit_price": mean(
            filter_rows(is_anomaly=False, prix_par_m2_broken=False), "prix_par_m2"
        ),
        **{
            f"share_{name}": len(filter_rows(prix_category=name)) / len(group_rows)
            for name in ("economique", "moyen", "haut_standing", "luxe")
        },
        "luxury_listings": len(filter_rows(luxury=True)),
        "mean_sale_prix": mean(filter_rows(transaction="vente")),
        "mean_rent": mean(filter_rows(transaction="location")),
        "dearness": safe_divide(
            mean(group_rows, "prix_par_m2"), mean(market_rows, "prix_par_m2")
        ),
        "clean_mean_prix": mean(filter_rows(is_anomaly=False)),
        "price_rank": rank(mean(group_rows), score_groups(market_rows, "ville", mean)),
        "volume_rank": rank(len(group_rows), score_groups(market_rows, "ville", len)),
        "market_share": len(group_rows) / len(market_rows),
        "top_ville": top(score_groups(market_rows, "ville", len)),
        "top_quartier": top(score_groups(filter_rows("quartier"), "quartier", mean)),
        "listings_ytd": len(get_rows_to_date("year")),
        "mean_prix_ytd": mean(get_rows_to_date("year")),
        "price_change": relative_change(
            mean(group_rows), mean(get_prior_period_rows(12))
        ),
        "volume_change": relative_change(
            len(group_rows), len(get_prior_period_rows(12))
        ),
        "moving_mean_prix": statistics.fmean(daily_means) if daily_means else None,
        "listings_qtd": (
            None if view.grain == "year" else len(get_rows_to_date("quarter"))
        ),
        "listings_year_before": len(get_prior_period_rows(12)),
        "listings_delta": len(group_rows) - len(get_prior_period_rows(12)),
    }


VIEWS = {
    "cities by month": View(("ville", "transaction"), grain="month"),
    "whole market by day": View(grain="day"),
    "one city card": View(
        (), {"ville": "fes", "transaction": "vente", "year": 2024}, "quarter"
    ),
    "overridden keys": View(("prix_category", "is_anomaly", "luxury"), grain="year"),
    "sliced keys": View(
        ("ville", "quartier", "year"),
        {"ville": ["fes", "casablanca"], "quartier": "Anfa", "is_anomaly": False},
        "quarter",
    ),
}


@pytest.mark.parametrize("view", VIEWS.values(), ids=VIEWS)
def test_all_measures_match_reference_implementation(spark, rough_dir, view):
    dated_listings_sql = f"""
        SELECT * REPLACE (if(quartier = 'unknown', 'Non spécifié', quartier) AS quartier),
            year(date_publication) AS year
        FROM {LISTINGS} WHERE year IS NOT NULL"""
    listings = [
        {**row, "period_start": truncate_date(row["date_publication"], view.grain)}
        for row in fetch_rows(rough_dir, dated_listings_sql)
    ]
    days = [row["date_publication"] for row in fetch_rows(rough_dir, "FROM dim_date")]
    slicers = {
        name: x if isinstance(x, list) else [x] for name, x in view.slicers.items()
    }
    filtered_rows = [
        row for row in listings if all(row[name] in slicers[name] for name in slicers)
    ]
    groups = {tuple(row[key] for key in view.keys) for row in filtered_rows}

    report_rows = queries.dashboard_refresh(spark, rough_dir, view=view).collect()

    assert len(MEASURES) == 41 and len(report_rows) == len(groups) > 1
    for actual in (row.asDict() for row in report_rows):
        keys = {key: actual.pop(key) for key in view.keys}
        groups.remove(tuple(keys.values()))
        expected = expected_measures(listings, days, view, keys)
        assert actual.keys() == expected.keys()
        for name, value in expected.items():
            assert same_value(
                actual[name], value
            ), f"{name} of {keys}: {actual[name]}, not {value}"


@pytest.mark.parametrize(
    "view", [View(("ville",)), DEFAULT_VIEW], ids=["no grain", "default"]
)
def test_dashboard_counts_undated_listings_with_null_trends(spark, rough_dir, view):
    report_df = queries.dashboard_refresh(spark, rough_dir, view=view)
    rows = [row.asDict() for row in report_df.collect()]
    assert report_df.columns == [*view.keys, *MEASURES]
    assert sum(row["listings"] for row in rows) == len(
        fetch_rows(rough_dir, f"FROM {LISTINGS}")
    )
    undated_rows = [row for row in rows if row.get("period_start") is None]
    assert undated_rows and {
        row[name] for row in undated_rows for name in ("growth", *TREND_MEASURES)
    } == {None}


def test_district_slicer_matches_display_label(spark, rough_dir):
    view = View(slicers={"quartier": "Non spécifié"})
    [row] = queries.dashboard_refresh(spark, rough_dir, view=view).collect()
    assert (
        row.listings
        == len(fetch_rows(rough_dir, f"FROM {LISTINGS} WHERE quartier = 'unknown'"))
        > 0
    )


def test_null_year_slicer_selects_undated_listings(spark, rough_dir):
    report_df = compute_measures(
        Star.from_folder(spark, rough_dir), View(slicers={"year": None}), "listings"
    )
    undated_rows = fetch_rows(
        rough_dir, f"FROM {LISTINGS} WHERE date_publication IS NULL"
    )
    assert report_df.first().listings == len(undated_rows) > 0


@pytest.fixture
def market(folder_of):
    """Return a factory that builds a data folder from (day, city, price) listings."""

    def build_folder(*listings):
        days, cities = ({listing[index] for listing in listings} for index in (0, 1))
        return folder_of(
            dim_date=[
                {"date_id": day.toordinal(), "date_publication": day} for day in days
            ],
            dim_localisation=[
                {"localisation_id": ord(city), "ville": city} for city in cities
            ],
            fact_annonces=[
                {
                    "date_id": day.toordinal(),
                    "localisation_id": ord(city),
                    "prix": Decimal(price),
                }
                for day, city, price in listings
            ],
        )

    return build_folder


def test_monthly_growth_is_null_when_previous_month_is_missing(spark, market):
    folder = market(
        *((date(2024, month, 9), "a", 1) for month in [1, 2, 2, 4, 4, 4, 4])
    )
    months = queries.monthly_growth(spark, folder).orderBy("month_start").collect()
    assert [row.growth for row in months] == [None, 1, None]


def test_moving_mean_weights_by_day_and_ytd_mean_weights_by_listing(spark, market):
    folder = market(
        *(
            (date(2024, 1, day), "a", price)
            for day, price in [(1, 100), (1, 300), (2, 500)]
        )
    )
    star = Star.from_folder(spark, folder)
    [row] = compute_measures(
        star, View(grain="month"), "moving_mean_prix", "mean_prix_ytd"
    ).collect()
    assert row[1:] == (350, 300)


def test_tied_cities_share_rank_and_top_city_is_first_alphabetically(spark, market):
    star = Star.from_folder(
        spark, market(*((date(2024, 1, 1), city, 1) for city in "cbcba"))
    )
    ranks_df = compute_measures(star, View(["ville"]), "volume_rank", "top_ville")
    assert sorted(ranks_df.collect()) == [("a", 2, "b"), ("b", 1, "b"), ("c", 1, "b")]


def test_slicer_accepts_column_predicate(spark, market):
    folder = market((date(2023, 5, 1), "a", 10), (date(2024, 5, 1), "a", 15))
    view = View(slicers={"mois_tri": F.col("mois_tri") > 202400}, grain="year")
    report_df = compute_measures(Star.from_folder(spark, folder), view, "price_change")
    assert report_df.collect() == [(date(2024, 1, 1), 0.5)]


def test_trend_measures_require_supported_grain(spark, empty_dir):
    with pytest.raises(ValueError, match="grain"):
        compute_measures(
            Star.from_folder(spark, empty_dir), View(["ville"]), "listings_ytd"
        )
    with pytest.raises(ValueError, match="grain"):
        View(grain="week")
