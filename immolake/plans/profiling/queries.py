"""Profiling queries and spot checks for the listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.operators import profile
from immolake.operators.select import take_ordered, rows_at_minimum, sample_rows
from immolake.plans.cleaning.steps import standardize
from immolake.rules import PLACEHOLDER_PRICE
from immolake.schema import NUMERIC_COLUMNS, RAW_COLUMNS
from immolake.sources.tables import read_table

CATEGORICAL_COLUMNS = (
    "ville",
    "quartier",
    "type_bien",
    "transaction",
    "nb_chambres",
    "nb_salles_bain",
)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_annonces").drop("loaded_at")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, blank and distinct counts and the maximum length for each raw column."""
    return profile.profile_text_columns(_read_raw(spark, data_dir), RAW_COLUMNS)


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null statistics of each silver column."""
    return profile.profile_table(
        read_table(spark, data_dir, "annonces_clean", declared=False)
    )


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each raw column and count its non-numeric values."""
    return profile.infer_types(_read_raw(spark, data_dir), RAW_COLUMNS)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies for each raw categorical column, most frequent first."""
    frequencies = profile.value_frequencies(
        _read_raw(spark, data_dir), CATEGORICAL_COLUMNS
    )
    return frequencies.orderBy("column_name", "frequency_rank", "value")


def repeated_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw listing IDs. Conflicting versions would violate the warehouse's unique key."""
    return profile.repeated_keys(
        _read_raw(spark, data_dir), "annonce_id", RAW_COLUMNS, "row_id"
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and quartiles for each numeric raw column."""
    parsed_df = standardize(_read_raw(spark, data_dir), *NUMERIC_COLUMNS)
    return profile.describe_numeric_columns(parsed_df, NUMERIC_COLUMNS)


def impossible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows with an invalid price, area or bedroom count, or the placeholder price."""
    rules = {
        "prix_not_positive": ("prix", F.col("prix") <= 0),
        "surface_not_positive": ("surface", F.col("surface") <= 0),
        "nb_chambres_negative": ("nb_chambres", F.col("nb_chambres") < 0),
        "prix_placeholder": ("prix", F.col("prix") == PLACEHOLDER_PRICE),
    }
    parsed_df = standardize(
        _read_raw(spark, data_dir), "prix", "surface", "nb_chambres"
    )
    violations = profile.find_rule_violations(
        parsed_df, rules, keep=["row_id", "annonce_id"]
    )
    return violations.select("row_id", "rule", "annonce_id", "value")


def cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with the minimum price, which is usually a placeholder or a typo."""
    listings = _read_raw(spark, data_dir).select(
        "row_id", "annonce_id", "ville", "transaction", "prix"
    )
    return rows_at_minimum(standardize(listings, "prix"), "prix")


def first_listings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` raw listings in source order."""
    return take_ordered(_read_raw(spark, data_dir), count, "row_id")


def seeded_sample(
    spark: SparkSession, data_dir: str, count: int = 15, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of raw listings for manual inspection."""
    return sample_rows(_read_raw(spark, data_dir), count, "row_id", seed)
