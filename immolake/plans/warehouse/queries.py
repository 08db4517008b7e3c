"""Warehouse jobs that read their input tables from a data directory.

Jobs that write accept a ``store`` and default to a temporary one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.columns import any_of
from immolake.operators.joins import lookup
from immolake.operators.profile import profile_table
from immolake.plans.warehouse import dimensions as dims
from immolake.plans.warehouse import gold, upserts, validation
from immolake.plans.warehouse.star import Star
from immolake.schema import DETAIL_FLAGS, FACT_KEYS
from immolake.sources.csv_files import read_inferred_csv
from immolake.sources.database import Database
from immolake.sources.scratch import materialize, scratch_scope
from immolake.sources.sizing import materialize_for_join
from immolake.sources.store import Store
from immolake.sources.tables import read_table

MERGED_LOCATION_TABLE = "merged.dim_localisation"
MERGED_FACT_TABLE = "merged.fact_annonces"


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annonces_clean")


def gold_build(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Build the 13-table warehouse from silver and return its flat export."""
    store = store or Store.temporary(spark)
    gold.load_gold(store, _read_silver(spark, data_dir))
    return gold.import_flat(spark, store.location(gold.FLAT_EXPORT))


def gold_build_luxury_priority(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Build the warehouse with ``luxury_priority`` and return its flat export.

    The category dimension keeps one row per price and surface category pair, preferring luxury.
    This drops listings and is meant for reconciling with a warehouse built that way.
    """
    store = store or Store.temporary(spark)
    gold.load_gold(store, _read_silver(spark, data_dir), luxury_priority=True)
    return gold.import_flat(spark, store.location(gold.FLAT_EXPORT))


def gold_constraint_gate(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Validate silver against the warehouse constraints and load it only if every row passes."""
    return gold.load_gold_strict(
        store or Store.temporary(spark), _read_silver(spark, data_dir)
    )


def _build_dimension(
    store: Store, dimension: dims.Dimension, members_df: DataFrame
) -> DataFrame:
    store.publish(*dims.stage_dimension(store, dimension, members_df))
    return dims.read_dimension(store.read, dimension)


def location_dimension(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the city, district and location dimensions from silver, and return them joined."""
    members_df = dims.assign_surrogate_keys(
        dims.LOCATION, dims.conform(_read_silver(spark, data_dir))
    )
    locations_df = _build_dimension(
        store or Store.temporary(spark), dims.LOCATION, members_df
    )
    return locations_df.select(
        "localisation_id", "ville_id", "ville", "quartier_id", "quartier"
    )


def property_dimension(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the property dimension and its three sub-dimensions, and return them joined."""
    members_df = dims.assign_surrogate_keys(
        dims.PROPERTY, dims.conform(_read_silver(spark, data_dir))
    )
    properties_df = _build_dimension(
        store or Store.temporary(spark), dims.PROPERTY, members_df
    )
    subdim_keys = [subdim.key for subdim in dims.PROPERTY.parts]
    return properties_df.select("bien_id", *subdim_keys, *dims.PROPERTY.columns)


def anomaly_dimension(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the per-listing anomaly dimension and its flag combinations, and return them joined."""
    conformed_df = dims.conform(
        _read_silver(spark, data_dir).dropna(subset="annonce_id")
    )
    attributes_df = conformed_df.select("row_id", *dims.ANOMALY.columns)
    members_df = materialize(
        lookup(
            attributes_df, dims.assign_anomaly_keys(conformed_df), ["row_id"], "inner"
        )
    )
    anomalies_df = _build_dimension(
        store or Store.temporary(spark), dims.ANOMALY, members_df
    )
    return anomalies_df.select(
        "anomalie_id", "annonce_id", "is_anomaly", "detail_id", *DETAIL_FLAGS
    )


def fact_surrogate_keys(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the warehouse tables with new surrogate keys and return each listing's six keys."""
    store = store or Store.temporary(spark)
    is_incomplete = any_of(
        map(F.isnull, ("annonce_id", "date_publication", "transaction"))
    )
    with scratch_scope(spark):
        valid_df, _ = gold.split_valid_and_rejected(
            _read_silver(spark, data_dir), F.when(is_incomplete, "incomplete")
        )
        store.publish(*gold.stage_snowflake(store, valid_df))
    return Star.from_store(store).facts.select("annonce_id", *FACT_KEYS)


def category_priority_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings ``luxury_priority`` would drop per price and surface category pair."""
    pair_counts_df = materialize_for_join(
        dims.conform(_read_silver(spark, data_dir))
        .groupBy("prix_category", "surface_category")
        .agg(
            F.expr("bool_or(luxury) AS luxury"),
            F.expr("count(*) AS listings"),
            F.expr("if(bool_or(luxury), count_if(luxury), count(*)) AS matched"),
        )
        .withColumn("lost", F.expr("listings - matched"))
    )
    return pair_counts_df.withColumn(
        "lost_share", F.col("lost") / pair_counts_df.agg(F.sum("listings")).scalar()
    )


def location_dimension_upsert(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Insert new silver locations into a stored copy of the dimension, preserving existing keys."""
    store = store or Store.temporary(spark)
    if store.location(MERGED_LOCATION_TABLE):
        existing_df = store.read(MERGED_LOCATION_TABLE)
    else:
        existing_df = read_table(spark, data_dir, "dim_localisation")
    merged_df = materialize(
        upserts.merge_members(dims.LOCATION, existing_df, _read_silver(spark, data_dir))
    )
    store.replace(MERGED_LOCATION_TABLE, merged_df.drop("is_new"))
    return merged_df


def fact_upsert(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert silver into a stored copy of the fact table, using the existing dimensions."""
    store = store or Store.temporary(spark)
    star = Star.from_folder(spark, data_dir)
    return upserts.upsert_facts(
        store, MERGED_FACT_TABLE, star, _read_silver(spark, data_dir)
    )


def flat_export(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export the warehouse as a 22-column CSV for reporting tools and return its rows."""
    snapshot = gold.export_flat(
        store or Store.temporary(spark), Star.from_folder(spark, data_dir)
    )
    return gold.import_flat(spark, snapshot.path)


def flat_export_profile(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Profile the flat export's column types and nulls when it is read with schema inference."""
    snapshot = gold.export_flat(
        store or Store.temporary(spark), Star.from_folder(spark, data_dir)
    )
    return profile_table(read_inferred_csv(spark, snapshot.path, multi_line=True))


def warehouse_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 50 post-load checks on silver and gold, and log the overall result."""
    silver = read_table(spark, data_dir, "annonces_clean", declared=False)
    checks_df = materialize(
        validation.run_checks(silver, Star.from_folder(spark, data_dir))
    )
    validation.report_validation_result(checks_df)
    return checks_df


def validation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check count, failure count and pass status for each post-load check family."""
    return validation.summarize_checks_by_family(warehouse_validation(spark, data_dir))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of layer row counts, anomalies, cities, dates and prices."""
    return validation.summarize(
        _read_silver(spark, data_dir), Star.from_folder(spark, data_dir)
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with orphaned foreign keys, grouped by listing and key."""
    orphans_df = validation.orphan_keys(Star.from_folder(spark, data_dir))
    return orphans_df.groupBy(*orphans_df.columns).agg(F.count("*").alias("fact_rows"))


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that are missing from silver or gold, or whose prices do not match."""
    facts_df = read_table(spark, data_dir, "fact_annonces")
    return validation.reconcile(_read_silver(spark, data_dir), facts_df)
