"""Transformations that the streaming jobs apply to the raw feed.

None sets a watermark, because listings can reappear months later and must still be counted. Each
function also accepts a batch DataFrame and produces the same rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.outliers import Fences
from immolake.operators.quantiles import collect_quantiles
from immolake.plans.cleaning import steps
from immolake.rules import DEFAULT_RULES, CleaningRules
from immolake.schema import RAW_COLUMNS


def standardized(feed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cast, standardize and flag listings using only the row-level cleaning rules."""
    columns = (
        "date_publication",
        "ville",
        "type_bien",
        "transaction",
        "prix",
        "surface",
    )
    return (
        steps.standardize(feed, *columns)
        .withColumn("type_bien", steps.infer_property_type())
        .select("row_id", "annonce_id", *columns)
        .withColumns(steps.flag_suspicious_values(rules))
    )


def raw_text(feed: DataFrame) -> DataFrame:
    """Select the deduplication columns, which exclude source position and load time."""
    return feed.select(*RAW_COLUMNS)


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return each listing's latest row, first price and row count, by load time then row ID."""
    sort_key = "struct(loaded_at, row_id)"
    return (
        steps.standardize(feed.dropna(subset="annonce_id"), "prix")
        .groupBy("annonce_id")
        .agg(
            F.expr(
                f"max_by(struct(row_id, loaded_at, titre, prix), {sort_key}) AS latest"
            ),
            F.expr(f"min_by(prix, {sort_key}) AS first_prix"),
            F.expr("count(*) AS rows_seen"),
        )
        .select("annonce_id", "latest.*", "first_prix", "rows_seen")
    )


def city_month_kpis(feed: DataFrame) -> DataFrame:
    """Aggregate listing counts and prices for sales and rentals by city and publication month."""
    typed_df = steps.standardize(
        feed, "date_publication", "ville", "transaction", "prix"
    )
    return (
        steps.sales_and_rentals(typed_df.dropna(subset="date_publication"))
        .groupBy(
            "ville",
            "transaction",
            F.trunc("date_publication", "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("listings"),
            F.avg("prix").alias("mean_prix"),
            F.min("prix").alias("min_prix"),
            F.max("prix").alias("max_prix"),
        )
    )


def compute_price_fences(
    silver: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, Fences]:
    """Compute IQR outlier fences for sale prices and rents from the silver table."""
    quartiles = collect_quantiles(silver, steps.prices_by_transaction(), (0.25, 0.75))
    return {
        label: Fences.of(values, rules.iqr_multiplier)
        for label, values in quartiles.items()
    }


def price_alerts(feed: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return the rows priced outside the fixed ``fences`` for their transaction type."""
    fence_cases = [
        F.when(
            F.col("transaction") == label,
            F.struct(low.alias("low"), high.alias("high")),
        )
        for label, (low, high) in fences.items()
    ]
    row_fences = F.coalesce(*fence_cases)
    return (
        steps.standardize(feed, "transaction", "prix")
        .select("row_id", "annonce_id", "transaction", "prix")
        .withColumns({"low_fence": row_fences["low"], "high_fence": row_fences["high"]})
        .filter("prix < low_fence OR prix > high_fence")
    )


def daily_quality(feed: DataFrame) -> DataFrame:
    """Compute null counts, parse failures and the mean delay since publication per load date."""
    null_check_columns = ("quartier", "type_bien", "transaction")
    return (
        steps.standardize(feed, "date_publication", "prix")
        .withColumn("load_date", F.to_date("loaded_at"))
        .groupBy("load_date")
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"count_if({name} IS NULL) AS null_{name}")
                for name in null_check_columns
            ),
            F.expr("count_if(date_publication IS NULL) AS bad_dates"),
            F.expr("count_if(prix IS NULL) AS bad_prices"),
            F.expr("avg(datediff(load_date, date_publication)) AS mean_delay_days"),
        )
    )
