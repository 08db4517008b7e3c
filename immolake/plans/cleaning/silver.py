"""Bronze-to-silver job: deduplicate, parse, impute and flag the raw listings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.dedup import distinct_rows
from immolake.operators.impute import fill_from_groups
from immolake.operators.ordering import fill_forward_column
from immolake.plans.cleaning import steps
from immolake.rules import DEFAULT_RULES, CleaningRules
from immolake.schema import BRONZE_TABLE, RAW_COLUMNS, SILVER_COLUMNS, SILVER_TABLE
from immolake.session import run_concurrently
from immolake.sources.audit import run_audited
from immolake.sources.scratch import materialize
from immolake.sources.store import Snapshot, Store

SILVER_EXPORT = "silver.annonces_clean_csv"


def distinct_listings(bronze: DataFrame) -> DataFrame:
    """Remove exact duplicates on the raw columns, then apply the row-level cleaning rules.

    The result is materialized because each statistic in ``clean_listings`` scans a few of its
    columns.
    """
    parsed = steps.standardize(distinct_rows(bronze, RAW_COLUMNS, "row_id"))
    return materialize(parsed.withColumn("type_bien", steps.infer_property_type()))


def clean_listings(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the silver rows from the output of ``distinct_listings``.

    Step order matters: rows with an unresolved transaction type still contribute to date and
    district imputation, but are excluded from room medians and outlier fences.
    """
    district_modes, inferred_transaction, with_filled_dates = run_concurrently(
        listings.sparkSession,
        [
            lambda: steps.compute_district_modes(listings),
            lambda: steps.infer_transaction_from_price(listings),
            lambda: fill_forward_column(
                listings, "date_publication", "row_id", backfill=True
            ),
        ],
    )
    transaction = F.coalesce("transaction", inferred_transaction)
    valid_listings = steps.sales_and_rentals(
        listings.withColumn("transaction", transaction)
    )
    fill_values = steps.compute_imputation_values(valid_listings)
    quantiles = steps.compute_market_quantiles(
        steps.impute_rooms_and_year(valid_listings, fill_values), rules
    )
    return (
        with_filled_dates.withColumn("transaction", transaction)
        .transform(steps.sales_and_rentals)
        .transform(fill_from_groups, district_modes, ["ville"])
        .transform(steps.impute_rooms_and_year, fill_values)
        .transform(steps.flag_anomalies, quantiles, rules)
        .transform(steps.add_features, rules)
        .withColumn("categorie_prix", steps.classify_price(quantiles["prix"]))
        .select(*SILVER_COLUMNS)
    )


def load_silver(
    store: Store, bronze: DataFrame | None = None, rules: CleaningRules = DEFAULT_RULES
) -> Snapshot:
    """Overwrite the silver table and its CSV export from ``bronze`` or the stored bronze table.

    The snapshot's metrics report duplicates removed, rows dropped, remaining nulls and anomalies.
    """

    def load() -> Snapshot:
        listings = distinct_listings(
            store.read(BRONZE_TABLE) if bronze is None else bronze
        )
        silver = store.stage(
            SILVER_TABLE,
            clean_listings(listings, rules),
            F.expr("count_if(is_anomaly) AS anomalies"),
            F.expr("count_if(prix_par_m2_broken) AS broken_unit_prices"),
            F.count_if(F.col("annee_construction") > rules.as_of_year).alias(
                "future_builds"
            ),
            *(
                F.expr(f"count(*) - count({name}) AS null_{name}")
                for name in RAW_COLUMNS
            ),
        )
        export, (distinct_count, input_count) = run_concurrently(
            store.spark,
            [
                lambda: store.stage(SILVER_EXPORT, store.read_snapshot(silver.path)),
                listings.selectExpr("count(*)", "coalesce(sum(copies), 0)").first,
            ],
        )
        store.publish(silver, export)
        drop_metrics = {
            "duplicates_removed": input_count - distinct_count,
            "rows_dropped": distinct_count - silver.rows,
        }
        return replace(silver, metrics={**drop_metrics, **silver.metrics})

    return run_audited(store, SILVER_TABLE, load)
