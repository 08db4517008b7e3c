"""Queries that run the cleaning jobs and individual steps on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.columns import first_matching_label
from immolake.functions.numeric import finite_or_null, unit_price
from immolake.functions.text import fingerprint, normalize_text
from immolake.operators.dedup import distinct_rows
from immolake.operators.impute import fill_from_groups, impute_median, impute_mode
from immolake.operators.joins import join_null_safe
from immolake.operators.ordering import fill_forward, add_dense_rank_desc
from immolake.operators.outliers import Fences, is_above_quantile, flag_group_outliers
from immolake.operators.profile import compare_tables, count_flags
from immolake.operators.quantiles import collect_quantiles, exact_quantiles
from immolake.plans.cleaning import steps
from immolake.plans.cleaning.exploratory import export_quick_clean
from immolake.plans.cleaning.silver import SILVER_EXPORT, load_silver
from immolake.rules import (
    DEFAULT_RULES,
    EXPECTED_ANOMALY_PERCENT,
    SALE,
    TRANSACTIONS,
    UNKNOWN,
)
from immolake.schema import (
    DETAIL_FLAGS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    ROOM_COLUMNS,
    SILVER_TABLE,
)
from immolake.session import run_concurrently
from immolake.sources.csv_files import read_csv
from immolake.sources.scratch import materialize
from immolake.sources.sizing import materialize_for_join
from immolake.sources.store import Store
from immolake.sources.tables import read_table


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_annonces")


def silver_clean(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the silver job on the raw listings and return the resulting table."""
    store = store or Store.temporary(spark)
    load_silver(store, _read_raw_listings(spark, data_dir))
    return store.read(SILVER_TABLE)


def exploratory_clean(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the exploratory cleaning job on the raw CSV lines and return the exported data."""
    lines = read_table(spark, data_dir, "annonces_csv")
    return export_quick_clean(store or Store.temporary(spark), lines)


def dedup_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw listings, returning the first ``row_id`` and occurrence count of each."""
    deduplicated = distinct_rows(
        _read_raw_listings(spark, data_dir), RAW_COLUMNS, "row_id"
    )
    return deduplicated.select("row_id", *RAW_COLUMNS, "copies")


def parse_raw_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw date and numeric columns, returning null for malformed values."""
    columns = ("date_publication", *NUMERIC_COLUMNS)
    return steps.standardize(_read_raw_listings(spark, data_dir), *columns).select(
        "row_id", *columns
    )


def fill_publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing publication dates in source order, backfilling leading nulls."""
    return (
        steps.standardize(_read_raw_listings(spark, data_dir), "date_publication")
        .selectExpr("row_id", "date_publication", "date_publication IS NULL AS filled")
        .transform(fill_forward, ["date_publication"], "row_id", backfill=True)
        .withColumn("filled", F.expr("filled AND date_publication IS NOT NULL"))
    )


def city_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw city spelling to its canonical name, with listing counts for both."""
    spelling_counts = (
        _read_raw_listings(spark, data_dir)
        .groupBy(F.col("ville").alias("ville_raw"))
        .agg(F.count("*").alias("listings"))
        .select(
            "ville_raw", steps.standard_city("ville_raw").alias("ville"), "listings"
        )
    )
    city_counts = spelling_counts.groupBy("ville").agg(
        F.sum("listings").alias("city_listings")
    )
    return join_null_safe(spelling_counts, city_counts, ["ville"])


def impute_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing districts with the most frequent district in the same city."""
    locations = steps.standardize(
        _read_raw_listings(spark, data_dir), "ville"
    ).selectExpr("row_id", "ville", "quartier", "quartier IS NULL AS imputed")
    imputed = fill_from_groups(
        locations, steps.compute_district_modes(locations), ["ville"]
    )
    return imputed.withColumn("imputed", F.expr("imputed AND quartier IS NOT NULL"))


def infer_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize property types, inferring missing ones from the title."""
    property_types = steps.standardize(
        _read_raw_listings(spark, data_dir), "type_bien"
    ).select(
        "row_id",
        steps.infer_property_type().alias("type_bien"),
        F.isnull("type_bien").alias("inferred"),
    )
    return property_types.withColumn(
        "inferred", F.expr("inferred AND type_bien IS NOT NULL")
    )


def impute_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and rentals, including those inferred from price. Log the dropped row count."""
    listings = steps.standardize(
        _read_raw_listings(spark, data_dir), "prix", "transaction"
    )
    return steps.resolve_transactions(listings.select("row_id", "prix", "transaction"))


def impute_rooms_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute room counts, floor and construction year by city and property type."""
    columns = (*steps.IMPUTATION_GROUP_KEYS, *ROOM_COLUMNS, "annee_construction")
    parsed = steps.standardize(_read_raw_listings(spark, data_dir), *columns).select(
        "row_id", *columns
    )
    listings = materialize(parsed)
    return steps.impute_rooms_and_year(
        listings, steps.compute_imputation_values(listings)
    )


def relabel_transactions_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel transaction types from price alone and flag the rows whose label changed."""
    listings = steps.standardize(
        _read_raw_listings(spark, data_dir), "prix", "transaction"
    )
    label = steps.infer_transaction_from_rank(listings)
    changed = ~label.eqNullSafe(F.col("transaction"))
    return listings.select(
        "row_id", "prix", label.alias("transaction"), changed.alias("changed")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by load month and cleaning outcome.

    Monthly duplicates are computed as total rows minus first occurrences, avoiding a self-join.
    """
    raw = _read_raw_listings(spark, data_dir).withColumn(
        "load_month", F.trunc(F.to_date("loaded_at"), "month")
    )
    first_occurrences = materialize(
        raw.groupBy(fingerprint(*RAW_COLUMNS), "prix", "transaction")
        .agg(F.min_by("load_month", "row_id").alias("load_month"))
        .select("load_month", "prix", "transaction")
        .transform(steps.standardize, "prix", "transaction")
    )
    declared = F.col("transaction")
    outcome = F.coalesce(
        first_matching_label(
            {"declared": declared.isin(*TRANSACTIONS), "invalid": declared.isNotNull()}
        ),
        F.concat(
            F.lit("imputed_"), steps.infer_transaction_from_price(first_occurrences)
        ),
        F.lit("unresolved"),
    )
    count_deltas = first_occurrences.withColumn("fate", outcome).selectExpr(
        "load_month", "stack(2, fate, 1, 'duplicate', -1) AS (outcome, row_count)"
    )
    return (
        count_deltas.union(raw.selectExpr("load_month", "'duplicate'", "1"))
        .groupBy("load_month", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
        .filter("row_count > 0")
        .withColumn(
            "share", F.expr("row_count / sum(row_count) OVER (PARTITION BY load_month)")
        )
    )


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality flags for raw sales and rentals."""
    columns = ("transaction", "prix", *steps.GLOBAL_OUTLIER_COLUMNS)
    parsed = steps.standardize(
        _read_raw_listings(spark, data_dir).select("row_id", *columns), *columns
    )
    listings = materialize(steps.sales_and_rentals(parsed))
    return steps.flag_anomalies(
        listings, steps.compute_market_quantiles(listings)
    ).drop(*columns)


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive price per square metre, building age, size class and calendar labels per raw row."""
    columns = ("date_publication", "prix", "surface", "annee_construction")
    parsed = steps.standardize(
        _read_raw_listings(spark, data_dir).select("row_id", *columns), *columns
    )
    return steps.add_features(parsed).drop(*columns)


def price_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw row a price class based on the global price quartiles."""
    prices = steps.standardize(
        _read_raw_listings(spark, data_dir).select("row_id", "prix"), "prix"
    )
    quartiles = collect_quantiles(prices, {"prix": "prix"}, (0.25, 0.5, 0.75))["prix"]
    return prices.withColumn("categorie_prix", steps.classify_price(quartiles))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact price quantiles used in cleaning, for sales, rentals and all rows."""
    scopes = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([*TRANSACTIONS, "all"])).alias("scope")
    )
    declared = F.col("transaction")
    transaction_scope = F.when(declared.isin(*TRANSACTIONS), declared)
    prices = steps.standardize(
        _read_raw_listings(spark, data_dir), "prix", "transaction"
    ).select("prix", F.explode(F.array(transaction_scope, F.lit("all"))).alias("scope"))
    probabilities = {
        f"p{percent}": percent / 100 for percent in (25, 40, 50, 60, 75, 99)
    }
    quantiles = exact_quantiles(prices, "prix", probabilities, ["scope"])
    return (
        join_null_safe(scopes, quantiles, ["scope"], "left")
        .withColumnRenamed("value_count", "prices")
        .fillna({"prices": 0})
    )


def outlier_fence_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price outlier counts under per-transaction-type and pooled IQR fences."""
    parsed = steps.standardize(
        _read_raw_listings(spark, data_dir), "prix", "transaction"
    )
    listings = steps.sales_and_rentals(parsed)
    transaction_prices = steps.prices_by_transaction()
    quartiles = collect_quantiles(
        listings, {**transaction_prices, "pooled": "prix"}, (0.25, 0.75)
    )

    summary_structs = []
    for transaction, price in transaction_prices.items():
        for basis, series in {"own": transaction, "pooled": "pooled"}.items():
            fences = Fences.of(quartiles[series], DEFAULT_RULES.iqr_multiplier)
            summary_structs.append(
                F.struct(
                    F.lit(transaction).alias("transaction"),
                    F.lit(basis).alias("basis"),
                    fences.low.alias("low_fence"),
                    fences.high.alias("high_fence"),
                    F.count(price).alias("listings"),
                    F.count_if(fences.exclude(price)).alias("outliers"),
                )
            )
    return (
        listings.agg(F.array(*summary_structs).alias("rows"))
        .select(F.inline("rows"))
        .filter("listings > 0")
        .withColumn("outlier_share", F.try_divide("outliers", "listings"))
    )


def anomaly_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver flags by city and transaction type, marking anomaly rates above the limit."""
    silver = read_table(spark, data_dir, "annonces_clean").withColumns(
        {
            "anomalies": F.col("is_anomaly"),
            "future_builds": F.col("annee_construction") > DEFAULT_RULES.as_of_year,
        }
    )
    flags = (*DETAIL_FLAGS, "luxury", "anomalies", "future_builds")
    counts = count_flags(silver, flags, ["ville", "transaction"])
    return counts.withColumnRenamed("row_count", "listings").selectExpr(
        "*",
        "anomalies / listings AS anomaly_rate",
        f"100 * anomalies > {EXPECTED_ANOMALY_PERCENT} * listings AS above_limit",
    )


def dearest_cities_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean sale price per square metre, directly from the raw listings."""
    columns = ("ville", "transaction", "prix", "surface")
    deduplicated = (
        _read_raw_listings(spark, data_dir)
        .select(fingerprint(*RAW_COLUMNS), *columns)
        .distinct()
    )
    listings = materialize(steps.standardize(deduplicated.select(*columns), *columns))
    transaction = F.coalesce(
        "transaction", steps.infer_transaction_from_price(listings)
    )
    city_stats = materialize_for_join(
        listings.filter(transaction == SALE)
        .withColumn("unit_price", unit_price("prix", "surface"))
        .groupBy("ville")
        .agg(
            F.count("*").alias("listings"),
            F.avg("prix").alias("mean_prix"),
            F.avg("unit_price").alias("mean_unit_price"),
            F.sum("unit_price").alias("unit_total"),
            F.count("unit_price").alias("unit_count"),
        )
    )
    market_stats = city_stats.selectExpr(
        "struct(sum(listings) AS listings, try_divide(sum(unit_total), sum(unit_count)) AS mean)"
    ).scalar()
    return add_dense_rank_desc(city_stats, "mean_unit_price", "price_rank").select(
        "ville",
        "listings",
        (F.col("listings") / market_stats["listings"]).alias("market_share"),
        "mean_prix",
        "mean_unit_price",
        F.try_divide("mean_unit_price", market_stats["mean"]).alias("dearness"),
        "price_rank",
    )


def silver_csv_round_trip(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export the silver table to CSV, read it back and compare each column with the original."""
    store = store or Store.temporary(spark)
    silver = read_table(spark, data_dir, "annonces_clean")
    export = store.replace(SILVER_EXPORT, silver)
    return compare_tables(read_csv(spark, export.path, silver.schema), silver, "row_id")


def clean_and_flag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, impute and flag user events, reusing the listing pipeline's operators."""
    events = materialize(
        read_table(spark, data_dir, "events")
        .distinct()
        .select(
            "event_id",
            "user_id",
            normalize_text("event_type").alias("event_type"),
            finite_or_null("value").alias("value"),
        )
    )
    with_event_type = materialize(
        impute_mode(events, "event_type", ["user_id"], default=UNKNOWN)
    )
    imputed = impute_median(with_event_type, ["value"], ["event_type"])
    flagged, is_top_value = run_concurrently(
        spark,
        [
            lambda: flag_group_outliers(imputed, "value", ["event_type"]),
            lambda: is_above_quantile(imputed, "value", 0.99),
        ],
    )
    return flagged.withColumn("top_value", is_top_value)
