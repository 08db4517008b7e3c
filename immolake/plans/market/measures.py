"""Definitions of the 41 market measures, grouped by dashboard.

For an empty group, counts are 0 and means are null. A ratio with a zero or null denominator is
null. A measure's filter on transaction, price class or flag overrides the row's filter context,
so on a sales row ``rental_listings`` still counts the rentals in the same city.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.numeric import relative_change
from immolake.plans.market.report import PERIOD, Formula, Scope, View, evaluate_formulas
from immolake.plans.warehouse.star import Star
from immolake.rules import PRICE_CLASSES, RENTAL, SALE


def listings(scope: Scope) -> Column:
    """Return the number of listings, including duplicates."""
    return scope.count()


def mean_prix(scope: Scope) -> Column:
    """Return the mean price in MAD."""
    return scope.mean("prix")


def mean_surface(scope: Scope) -> Column:
    """Return the mean area in square metres."""
    return scope.mean("surface")


def mean_unit_price(scope: Scope) -> Column:
    """Return the mean of per-listing prices per square metre, not total price over total area."""
    return scope.mean("prix_par_m2")


def share(**filters: object) -> Formula:
    """Build a formula dividing the listing count under ``filters`` by the row's listing count."""
    return lambda scope: F.try_divide(scope.only(**filters).count(), scope.count())


def month_over_month(scope: Scope) -> Column:
    """Return the relative change in month-to-date volume against the period a month earlier.

    The result is null at quarter and year grain.
    """
    if scope.grain in ("quarter", "year"):
        return F.lit(None).cast("double")
    return relative_change(scope.to_date("month").count(), scope.earlier(1).count())


def quarter_to_date(scope: Scope) -> Column:
    """Return the quarter-to-date listing count, or null at year grain."""
    if scope.grain == "year":
        return F.lit(None).cast("bigint")
    return scope.to_date("quarter").count()


OVERVIEW_MEASURES: dict[str, Formula] = {
    "listings": listings,
    "mean_prix": mean_prix,
    "median_prix": lambda s: s.median("prix"),
    "mean_surface": mean_surface,
    "mean_unit_price": mean_unit_price,
    "cities": lambda s: s.distinct("ville"),
    "sale_listings": lambda s: s.only(transaction=SALE).count(),
    "rental_listings": lambda s: s.only(transaction=RENTAL).count(),
    "rental_rate": share(transaction=RENTAL),
    "growth": month_over_month,
    "anomalies": lambda s: s.only(is_anomaly=True).count(),
    "anomaly_rate": share(is_anomaly=True),
}

# The city, type and district means alias the base means; the dashboard visual sets the grouping.
PRICE_MEASURES: dict[str, Formula] = {
    "city_mean_prix": mean_prix,
    "gap_to_market": lambda s: mean_prix(s) - mean_prix(s.across("ville")),
    "clean_mean_unit_price": lambda s: mean_unit_price(
        s.only(is_anomaly=False, prix_par_m2_broken=False)
    ),
    **{f"share_{name}": share(prix_category=name) for name in PRICE_CLASSES},
    "luxury_listings": lambda s: s.only(luxury=True).count(),
    "mean_sale_prix": lambda s: mean_prix(s.only(transaction=SALE)),
    "mean_rent": lambda s: mean_prix(s.only(transaction=RENTAL)),
    "dearness": lambda s: F.try_divide(
        mean_unit_price(s), mean_unit_price(s.across("ville"))
    ),
    "type_mean_surface": mean_surface,
    "clean_mean_prix": lambda s: mean_prix(s.only(is_anomaly=False)),
}

GEOGRAPHY_MEASURES: dict[str, Formula] = {
    "price_rank": lambda s: s.rank("ville", mean_prix),
    "volume_rank": lambda s: s.rank("ville", listings),
    "market_share": lambda s: F.try_divide(s.count(), s.across("ville").count()),
    "district_mean_prix": mean_prix,
    "top_ville": lambda s: s.top("ville", listings)["name"],
    "top_quartier": lambda s: s.top("quartier", mean_prix)["name"],
    "city_mean_unit_price": mean_unit_price,
    "districts": lambda s: s.distinct("quartier"),
}

TREND_MEASURES: dict[str, Formula] = {
    "listings_ytd": lambda s: s.to_date("year").count(),
    "mean_prix_ytd": lambda s: mean_prix(s.to_date("year")),
    "price_change": lambda s: relative_change(mean_prix(s), mean_prix(s.earlier(12))),
    "volume_change": lambda s: relative_change(s.count(), s.earlier(12).count()),
    "moving_mean_prix": lambda s: s.trailing(3, mean_prix)["mean"],
    "listings_qtd": quarter_to_date,
    "listings_year_before": lambda s: s.earlier(12).count(),
    "listings_delta": lambda s: s.count() - s.earlier(12).count(),
}

MEASURES = OVERVIEW_MEASURES | PRICE_MEASURES | GEOGRAPHY_MEASURES | TREND_MEASURES

# Shown alongside the main measures in reports to provide context.
SUPPORTING_MEASURES: dict[str, Formula] = {
    "reliable_listings": lambda s: s.only(
        is_anomaly=False, prix_par_m2_broken=False
    ).count(),
    "name_mean_prix": lambda s: mean_prix(s.across("ville")),
    "top_ville_listings": lambda s: s.top("ville", listings)["score"],
    "top_quartier_prix": lambda s: s.top("quartier", mean_prix)["score"],
    "previous_listings": lambda s: s.earlier(1).count(),
    "listings_mtd": lambda s: s.to_date("month").count(),
    "mean_prix_year_before": lambda s: mean_prix(s.earlier(12)),
    "compared_date": lambda s: F.add_months(PERIOD, -12),
    "anchor_date": lambda s: s.trailing(3, mean_prix)["anchor"],
    "priced_days": lambda s: s.trailing(3, mean_prix)["days"],
}


def compute_measures(star: Star, view: View, *names: str) -> DataFrame:
    """Compute the named main or supporting measures for a view.

    If no names are given, compute all 41 measures. Time-based measures are then null for rows
    without a period.
    """
    if names:
        return evaluate_formulas(
            star, view, {name: (MEASURES | SUPPORTING_MEASURES)[name] for name in names}
        )
    time_measures = {
        name: _null_without_period(name) for name in ("growth", *TREND_MEASURES)
    }
    return evaluate_formulas(star, view, MEASURES | time_measures)


def _null_without_period(name: str) -> Formula:
    def formula(scope: Scope) -> Column:
        if scope.grain is None:
            return F.lit(None).cast(
                "bigint" if name.startswith("listings") else "double"
            )
        return F.when(F.isnotnull(PERIOD), MEASURES[name](scope))

    return formula
