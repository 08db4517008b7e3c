"""Exploratory cleaning that keeps every distinct listing and bypasses the medallion layers.

It intentionally differs from the silver job. Deduplication runs after numeric parsing, so ``3``
equals ``3.0``; declared transaction types are replaced by ones inferred from the price; sales and
rentals share outlier thresholds; floor outliers do not count as anomalies; a future construction
year gives a negative age; half bathrooms are kept; and a price of zero has no category.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from immolake.functions.columns import any_of
from immolake.functions.numeric import building_age
from immolake.operators.dedup import distinct_rows
from immolake.operators.impute import fill_from_groups
from immolake.operators.ordering import fill_forward_column
from immolake.plans.cleaning import steps
from immolake.rules import DEFAULT_RULES, TRANSACTIONS, CleaningRules
from immolake.schema import ANOMALY_FLAGS, NUMERIC_COLUMNS, RAW_COLUMNS, SILVER_COLUMNS
from immolake.session import run_concurrently
from immolake.sources.csv_files import read_csv
from immolake.sources.deliveries import accepted_records, classify_lines, read_lines
from immolake.sources.scratch import materialize, scratch_scope
from immolake.sources.store import Store

EXPLORATION_EXPORT = "exploration.annonces_clean_csv"
EXPLORATION_COLUMNS = tuple(
    x for x in SILVER_COLUMNS if x not in ("prix_par_m2_broken", "day")
)

log = logging.getLogger(__name__)


def export_quick_clean(
    store: Store,
    source: str | DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    multi_line: bool = False,
) -> DataFrame:
    """Clean ``source``, overwrite the exploration CSV and return the exported data.

    ``source`` is a directory of CSV files or a DataFrame of their lines. Logs the number of
    duplicates removed and the remaining null counts.
    """
    with scratch_scope(store.spark):
        lines = (
            read_lines(store.spark, source, multi_line)
            if isinstance(source, str)
            else source
        )
        dedup_metrics = Observation()
        cleaned = (
            quick_clean(accepted_records(classify_lines(lines)), rules)
            .observe(dedup_metrics, F.expr("coalesce(sum(copies - 1), 0) AS removed"))
            .drop("copies")
        )
        null_counts = [F.count_if(F.isnull(name)).alias(name) for name in RAW_COLUMNS]
        export = store.replace(EXPLORATION_EXPORT, cleaned, *null_counts)
    remaining_nulls = {name: count for name, count in export.metrics.items() if count}
    log.info(
        "removed %d duplicates; nulls left: %s",
        dedup_metrics.get["removed"],
        remaining_nulls,
    )
    return read_csv(store.spark, export.path, cleaned.schema)


def quick_clean(records: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean raw text records with a ``row_id``; return the exploration columns and ``copies``."""
    listings = materialize(
        records.transform(steps.standardize, *NUMERIC_COLUMNS)
        .transform(distinct_rows, RAW_COLUMNS, "row_id")
        .transform(steps.standardize, "date_publication", "ville", "type_bien")
        .withColumn("type_bien", steps.infer_property_type())
    )
    district_modes, imputation_values, inferred_transaction = run_concurrently(
        records.sparkSession,
        [
            lambda: steps.compute_district_modes(listings),
            lambda: steps.compute_imputation_values(listings),
            lambda: steps.infer_transaction_from_rank(listings),
        ],
    )

    def relabel_and_impute(df: DataFrame) -> DataFrame:
        labelled = df.withColumn("transaction", inferred_transaction)
        return steps.impute_rooms_and_year(
            labelled, imputation_values, fractional=["nb_salles_bain"]
        )

    market_quantiles = steps.compute_market_quantiles(
        relabel_and_impute(listings), rules
    )
    pooled_quantiles = {
        **market_quantiles,
        **dict.fromkeys(TRANSACTIONS, market_quantiles["prix"]),
    }
    column_overrides = {
        "is_anomaly": any_of(flag for flag in ANOMALY_FLAGS if flag != "etage_outlier"),
        "age_estime": building_age(
            "annee_construction", rules.as_of_year, allow_negative=True
        ),
        "categorie_prix": F.when(
            F.col("prix") > 0, steps.classify_price(market_quantiles["prix"])
        ),
    }
    return (
        relabel_and_impute(
            fill_forward_column(listings, "date_publication", "row_id", backfill=True)
        )
        .transform(fill_from_groups, district_modes, ["ville"])
        .transform(steps.flag_anomalies, pooled_quantiles, rules)
        .transform(steps.add_features, rules)
        .withColumns(column_overrides)
        .select(*EXPLORATION_COLUMNS, "copies")
    )
