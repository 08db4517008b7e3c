"""Estimation and ML queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.numeric import is_finite_positive
from immolake.functions.text import first_matching_keyword
from immolake.operators.effects import fit_adjusted_effects
from immolake.operators.joins import lookup
from immolake.operators.outliers import QUARTILES, Fences
from immolake.operators.quantiles import approximate_quantiles
from immolake.operators.trimming import trim_outliers_iteratively
from immolake.plans.cleaning.steps import sales_and_rentals, standardize
from immolake.plans.estimation.classifiers import (
    predict_class_probabilities,
    predict_class,
)
from immolake.plans.estimation.relisting import group_reposts
from immolake.plans.estimation.valuation import estimate_fair_prices
from immolake.plans.market.model import get_market_listings
from immolake.plans.warehouse.star import Star
from immolake.rules import DEFAULT_RULES, RENTAL, SALE, TRANSACTIONS, TYPE_KEYWORDS
from immolake.sources.scratch import materialize, materialize_with_cleanup
from immolake.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error of about 0.8% on distinct counts.
_SKETCH_BITS = 14


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the price quartiles and luxury threshold per city and transaction type."""
    group_keys = ["ville", "transaction"]
    listings = get_market_listings(Star.from_folder(spark, data_dir), group_keys)
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    estimates = approximate_quantiles(listings, "prix", probabilities, group_keys)
    return estimates.withColumnRenamed("value_count", "prices")


def approx_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw sale and rental price outliers using approximate quartiles per transaction type."""
    raw = read_table(spark, data_dir, "stg_annonces").select(
        "row_id", "transaction", "prix"
    )
    listings = sales_and_rentals(standardize(raw, "transaction", "prix"))
    # Sketches depend on merge order, so materialize to give every row the same quartiles.
    quartiles = materialize(
        approximate_quantiles(listings, "prix", QUARTILES, ["transaction"])
    )
    is_outlier = Fences.around("q1", "q3", DEFAULT_RULES.iqr_multiplier).exclude("prix")
    return lookup(listings.dropna(subset="prix"), quartiles, ["transaction"]).select(
        "row_id", "transaction", "prix", "q1", "q3", is_outlier.alias("prix_outlier")
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows and estimate distinct listing ids per day, month, year and overall.

    HyperLogLog sketches are built once per day, then merged for the coarser grains.
    """
    daily_sketches = (
        read_table(spark, data_dir, "stg_annonces")
        .groupBy(F.to_date("loaded_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            # The sketch ignores empty strings, so append a suffix to count them as valid ids.
            F.hll_sketch_agg(F.concat("annonce_id", F.lit(".")), _SKETCH_BITS).alias(
                "ids"
            ),
        )
    )
    periods = (
        "stack(4, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'),"
        " 'all', date(NULL)) AS (grain, period_start)"
    )
    return (
        daily_sketches.selectExpr(periods, "row_count", "ids")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_listings"),
        )
    )


def repeated_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices by city and transaction type after trimming outliers until convergence."""
    listings = read_table(spark, data_dir, "annonces_clean").filter(
        is_finite_positive("prix")
    )
    trimmed_stats = trim_outliers_iteratively(
        listings, "prix", ["ville", "transaction"], DEFAULT_RULES.iqr_multiplier
    )
    return trimmed_stats.withColumnsRenamed(
        {
            "row_count": "listings",
            "passes": "rounds",
            "lowest": "min_prix",
            "mean": "mean_prix",
            "highest": "max_prix",
        }
    )


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw listing ids by property so that reposts are counted once."""
    raw = read_table(spark, data_dir, "stg_annonces")
    return materialize_with_cleanup(spark, lambda: group_reposts(raw))


def _read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "annonces_clean")
        .filter((F.col("transaction") == SALE) & ~F.col("is_anomaly"))
        .filter(is_finite_positive("prix_par_m2"))
        .dropna(subset=["ville", "type_bien", "date_publication"])
        .withColumn("log_unit_price", F.log("prix_par_m2"))
    )


def mix_adjusted_city_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sale price index per city (baseline 1), controlling for property type and year."""
    sales = _read_valid_sales(spark, data_dir).withColumn(
        "year", F.year("date_publication")
    )
    effects = fit_adjusted_effects(
        sales, "log_unit_price", "ville", ["type_bien", "year"]
    )
    return effects.selectExpr(
        "ville", "row_count AS listings", "exp(effect) AS price_index"
    )


def learned_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw row's probability of being a sale, training on the labelled rows."""
    label = F.when(F.col("transaction").isin(*TRANSACTIONS), F.col("transaction"))
    scored = predict_class_probabilities(
        read_table(spark, data_dir, "stg_annonces"), "transaction", label
    )
    sale_probability = F.expr(
        f"coalesce(probabilities['{SALE}'], 1 - probabilities['{RENTAL}'], 0.5D)"
    )
    return scored.select(
        "row_id",
        "label",
        F.when(sale_probability >= 0.5, SALE).otherwise(RENTAL).alias("predicted"),
        sale_probability.alias("sale_probability"),
    )


def learned_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared, keyword-matched and predicted property types for each raw row."""
    raw = read_table(spark, data_dir, "stg_annonces")
    label = F.expr("nullif(type_bien, '')")
    keyword = first_matching_keyword("titre", TYPE_KEYWORDS).alias("keyword_type")
    scored = predict_class_probabilities(raw, "type_bien", label, keyword)
    # Fall back to an arbitrary observed label when the model has no prediction.
    fallback_label = standardize(raw, "type_bien").agg(F.min(label)).scalar()
    predicted = F.coalesce(predict_class(), fallback_label)
    return scored.select(
        "row_id", "label", "keyword_type", predicted.alias("predicted")
    )


def learned_fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid listing's fair price; a ``price_ratio`` above 1 means overpriced."""
    valid_listings = (
        sales_and_rentals(read_table(spark, data_dir, "annonces_clean"))
        .filter(~F.col("is_anomaly"))
        .filter(is_finite_positive("prix") & is_finite_positive("surface"))
    )
    return estimate_fair_prices(valid_listings).withColumn(
        "price_ratio", F.expr("prix / fair_prix")
    )
