"""Market report queries over the warehouse tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from immolake.plans.market import dashboards
from immolake.plans.market.measures import OVERVIEW_MEASURES, compute_measures
from immolake.plans.market.report import PERIOD, View, evaluate_formulas
from immolake.plans.warehouse import gold
from immolake.plans.warehouse.star import Star
from immolake.rules import PRICE_CLASSES, SALE
from immolake.schema import DETAIL_FLAGS
from immolake.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)
from immolake.sources.store import Store
from immolake.sources.tables import read_table


def reporting_model_refresh(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write and return the denormalized, labelled reporting table for dashboards."""
    star = Star.from_folder(spark, data_dir)
    return dashboards.refresh_reporting_table(store or Store.temporary(spark), star)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    view: View = dashboards.DEFAULT_VIEW,
) -> DataFrame:
    """Write and return all 41 measures for a view, by default per city, transaction and month."""
    star = Star.from_folder(spark, data_dir)
    return dashboards.refresh_measures(store or Store.temporary(spark), star, view)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market-wide volume, prices, area, city count, rental share and anomaly rate."""
    measure_names = [name for name in OVERVIEW_MEASURES if name != "growth"]
    return compute_measures(Star.from_folder(spark, data_dir), View(), *measure_names)


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs by city, property type and transaction.

    Sale and rental counts ignore the row's transaction value.
    """
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("ville", "type_bien", "transaction")),
        "listings",
        "mean_prix",
        "median_prix",
        "mean_surface",
        "anomaly_rate",
        "sale_listings",
        "rental_listings",
        "rental_rate",
    )


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every combination of the year, city, type and transaction slicers."""
    slicers = ("year", "ville", "type_bien", "transaction")
    star = Star.from_folder(spark, data_dir)
    return materialize_with_cleanup(
        spark, lambda: dashboards.compute_slicer_totals(star, slicers)
    )


def city_price_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean price and unit price with the market mean, by transaction."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("transaction", "ville")),
        "listings",
        "mean_prix",
        "mean_unit_price",
        "gap_to_market",
        "dearness",
    )


def reliable_price_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean prices by city and transaction, with and without flagged listings.

    The clean means exclude anomalies; the clean unit price also excludes invalid unit prices.
    """
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("ville", "transaction")),
        "listings",
        "mean_prix",
        "mean_unit_price",
        "clean_mean_prix",
        "reliable_listings",
        "clean_mean_unit_price",
    )


def price_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price class shares and the luxury listing count by city and property type."""
    share_measures = [f"share_{name}" for name in PRICE_CLASSES]
    view = View(by=("ville", "type_bien"))
    return compute_measures(
        Star.from_folder(spark, data_dir),
        view,
        "listings",
        *share_measures,
        "luxury_listings",
    )


def property_type_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean area, sale price and rent by city and property type."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("ville", "type_bien")),
        "listings",
        "mean_surface",
        "sale_listings",
        "mean_sale_prix",
        "rental_listings",
        "mean_rent",
    )


def sliced_city_card(
    spark: SparkSession,
    data_dir: str,
    city: str = "casablanca",
    property_type: str = "appartement",
    year: int = 2024,
) -> DataFrame:
    """Return quarterly sales KPIs for one city, property type and year.

    Includes market comparisons, mean rent and prior-year volume.
    """
    slicers = {
        "ville": city,
        "type_bien": property_type,
        "transaction": SALE,
        "year": year,
    }
    measure_names = (
        "listings",
        "mean_prix",
        "market_share",
        "gap_to_market",
        "mean_rent",
        "listings_year_before",
    )
    view = View(slicers=slicers, grain="quarter")
    kpis = compute_measures(Star.from_folder(spark, data_dir), view, *measure_names)
    return kpis.select(F.quarter(PERIOD).alias("quarter"), *measure_names)


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listings for each observed combination of data quality flags."""
    formulas = {
        "listings": OVERVIEW_MEASURES["listings"],
        "anomalies": OVERVIEW_MEASURES["anomalies"],
        "share": lambda scope: scope.count() / scope.across(*DETAIL_FLAGS).count(),
        "mean_prix": OVERVIEW_MEASURES["mean_prix"],
    }
    return evaluate_formulas(
        Star.from_folder(spark, data_dir), View(by=DETAIL_FLAGS), formulas
    )


def city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean price and by volume, separately for sales and rentals."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("transaction", "ville")),
        "listings",
        "mean_prix",
        "districts",
        "market_share",
        "price_rank",
        "volume_rank",
    )


def district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's mean prices and the mean across same-named districts in all cities."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("transaction", "ville", "quartier")),
        "listings",
        "mean_prix",
        "mean_unit_price",
        "name_mean_prix",
    )


def top_city_and_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top city by volume and top district by mean price, per year and transaction."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("year", "transaction")),
        "top_ville",
        "top_ville_listings",
        "top_quartier",
        "top_quartier_prix",
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth in listing volume by city and calendar month."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("ville",), grain="month"),
        "listings",
        "previous_listings",
        "growth",
    ).withColumnRenamed(PERIOD, "month_start")


def period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily MTD, QTD and YTD volumes and the YTD mean price, by city and transaction."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("ville", "transaction"), grain="day"),
        "listings",
        "listings_mtd",
        "listings_qtd",
        "listings_ytd",
        "mean_prix_ytd",
    ).withColumnRenamed(PERIOD, "date_publication")


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly volume and mean price year over year, by city and transaction."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("ville", "transaction"), grain="month"),
        "listings",
        "mean_prix",
        "listings_year_before",
        "mean_prix_year_before",
        "listings_delta",
        "volume_change",
        "price_change",
    ).withColumnRenamed(PERIOD, "month_start")


def daily_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume and mean price year over year; leap days map to 28 February."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("transaction",), grain="day"),
        "compared_date",
        "listings",
        "mean_prix",
        "listings_year_before",
        "volume_change",
        "price_change",
    ).withColumnRenamed(PERIOD, "date_publication")


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-month moving average of daily mean prices by city, transaction and month."""
    return compute_measures(
        Star.from_folder(spark, data_dir),
        View(by=("ville", "transaction"), grain="month"),
        "anchor_date",
        "priced_days",
        "moving_mean_prix",
    ).withColumnRenamed(PERIOD, "month_start")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonality of listing volume by property type and month of year.

    Only months with listings are averaged, so a gap in the feed is not read as a slow season.
    """
    view = View(by=("type_bien",), grain="month")
    baseline_expr = "sum(listings) OVER (PARTITION BY type_bien) / sum(years) OVER (PARTITION BY type_bien)"
    return (
        compute_measures(Star.from_folder(spark, data_dir), view, "listings")
        .groupBy("type_bien", F.month(PERIOD).alias("month"))
        .agg(F.sum("listings").alias("listings"), F.count("*").alias("years"))
        .withColumn("mean_listings", F.expr("listings / years"))
        .withColumn("seasonal_index", F.expr(f"mean_listings / ({baseline_expr})"))
    )
