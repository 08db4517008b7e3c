"""Reporting model: warehouse listings enriched with dimension attributes and display labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.columns import all_of, is_true
from immolake.functions.dates import month_label, month_sort_key, quarter_label
from immolake.functions.text import map_aliases
from immolake.plans.warehouse.star import Star
from immolake.rules import PRICE_CLASSES, UNKNOWN, UNKNOWN_DISTRICT_LABEL
from immolake.schema import MEASURE_TYPES, PLACE_COLUMNS, PROPERTY_COLUMNS

_DATE_EXTRACTORS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "day": F.dayofmonth,
    "periode_label": quarter_label,
    "mois_label": month_label,
    "mois_tri": month_sort_key,
}
DATE_ATTRIBUTES = ("date_publication", *_DATE_EXTRACTORS)

REPORTING_COLUMNS = (
    "annonce_id",
    "date_publication",
    "periode_label",
    "mois_label",
    "mois_tri",
    *PLACE_COLUMNS,
    *PROPERTY_COLUMNS,
    "transaction",
    "prix_category",
    "ordre_prix",
    "surface_category",
    "luxury",
    "is_anomaly",
    "prix_par_m2_broken",
    "reliable",
    *MEASURE_TYPES,
)


def price_class_order() -> Column:
    """Return the price class sort key: 1 (cheapest) to 4, or 0 for any other value."""
    position = F.array_position(F.lit(list(PRICE_CLASSES)), F.col("prix_category"))
    return F.coalesce(position, F.lit(0)).cast("int")


def is_reliable() -> Column:
    """Return whether the anomaly and invalid unit price flags are both false (not null)."""
    return is_true(F.expr("NOT is_anomaly AND NOT prix_par_m2_broken"))


def get_market_listings(
    star: Star, attributes: Iterable[str], filters: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return reportable fact rows with the given attributes, applying per-attribute ``filters``.

    Facts with a zero or negative unit price are excluded. Facts with no matching dimension row
    are kept, with null attributes. Date labels are computed once per date, not once per fact.
    """
    required = set(attributes)
    date_columns = {
        name: extract("date_publication")
        for name, extract in _DATE_EXTRACTORS.items()
        if name in required
    }
    derived_columns = {}
    if date_columns:
        required.add("date_publication")
        star = star.replacing(
            "dim_date", star.table("dim_date").withColumns(date_columns)
        )
    if "ordre_prix" in required:
        required.add("prix_category")
        derived_columns["ordre_prix"] = price_class_order()
    if "reliable" in required:
        required.add("prix_par_m2_broken")
        derived_columns["reliable"] = is_reliable()
    valid_facts = star.facts.filter("prix_par_m2 IS NULL OR prix_par_m2 > 0")
    pushdown_filters = dict(filters or {})
    post_join_filters = [
        pushdown_filters.pop(name)
        for name in derived_columns
        if name in pushdown_filters
    ]
    listings = star.replacing("fact_annonces", valid_facts).with_attributes(
        required, where=pushdown_filters
    )
    listings = listings.withColumns(derived_columns) if derived_columns else listings
    return listings.filter(all_of(post_join_filters)) if post_join_filters else listings


def with_display_labels(star: Star) -> Star:
    """Return the star schema with unknown districts mapped to their French display label."""
    district_label = map_aliases("quartier", {UNKNOWN: UNKNOWN_DISTRICT_LABEL})
    locations = star.table("dim_localisation").withColumn("quartier", district_label)
    return star.replacing("dim_localisation", locations)


def build_reporting_table(star: Star) -> DataFrame:
    """Build the denormalized dashboard table: one row per listing, with display labels."""
    return get_market_listings(with_display_labels(star), REPORTING_COLUMNS).select(
        *REPORTING_COLUMNS
    )
