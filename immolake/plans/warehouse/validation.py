"""Post-load data quality checks. Failures are reported rather than raised."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.functions.numeric import finite_or_null
from immolake.operators.constraints import measure_checks, union_all
from immolake.operators.joins import lookup, find_orphan_keys, stored_row_position
from immolake.plans.warehouse.star import Star
from immolake.schema import DERIVED_TYPES, FACT_COLUMNS, FACT_KEYS

_OPTIONAL_IN_SILVER = ("nb_salles_bain_outlier", "logic_anomaly")
_NULLABLE_IN_FACTS = ("anomalie_id", "prix_par_m2")
_OUT_OF_RANGE = {
    "not_positive": ("<= 0", ("prix", "surface", "prix_par_m2")),
    "negative": ("< 0", ("prix", "age_estime", "nb_chambres")),
}
_LABEL_COLUMNS_BY_DIMENSION = {
    "dim_localisation": ("ville", "quartier"),
    "dim_bien": ("type_bien",),
}

_compute_check_metrics = partial(
    measure_checks, names=("family", "subject", "observed")
)

log = logging.getLogger(__name__)


def orphan_keys(star: Star) -> DataFrame:
    """Return one row per fact and non-null foreign key with no matching dimension row."""
    shared_dims = {key: star.table(table) for key, table in FACT_KEYS.items()}
    # Check the large anomaly dimension in a separate scan to keep other keys out of its shuffle.
    anomaly_dims = {"anomalie_id": shared_dims.pop("anomalie_id")}
    return union_all(
        [
            find_orphan_keys(star.facts, tables, ["annonce_id"])
            for tables in (shared_dims, anomaly_dims)
        ]
    )


def _count_duplicate_ids(table: str, df: DataFrame) -> DataFrame:
    return _compute_check_metrics(
        df, {("duplicates", table): F.expr("count(*) - count(DISTINCT annonce_id)")}
    )


def _run_silver_checks(silver: DataFrame) -> DataFrame:
    actual_columns = set(silver.columns)
    checks = {
        ("columns", name): F.lit(int(name not in actual_columns))
        for name in DERIVED_TYPES
        if name not in _OPTIONAL_IN_SILVER
    }
    for family, (comparison, columns) in _OUT_OF_RANGE.items():
        for name in columns:
            violation_expr = (
                f"{name} {comparison}" if name in actual_columns else "false"
            )
            checks[family, name] = F.expr(f"count_if({violation_expr})")
    return _compute_check_metrics(silver, checks)


def _run_fact_checks(facts_df: DataFrame) -> DataFrame:
    checks = {
        ("nulls", name): F.expr(f"count_if({name} IS NULL)")
        for name in FACT_COLUMNS
        if name not in _NULLABLE_IN_FACTS
    }
    return _compute_check_metrics(
        facts_df, {("volume", "fact_annonces"): F.count("*"), **checks}
    )


def _run_dimension_checks(table: str, dim_df: DataFrame) -> DataFrame:
    checks = {
        ("volume", name): F.count_distinct(name)
        for name in _LABEL_COLUMNS_BY_DIMENSION.get(table, ())
    }
    if table == "dim_localisation":
        checks["duplicates", table] = F.expr(
            "count(*) - count(DISTINCT ville, quartier)"
        )
    return _compute_check_metrics(dim_df, {("volume", table): F.count("*"), **checks})


def run_checks(silver: DataFrame, star: Star) -> DataFrame:
    """Run the 50 checks and return rows of ``family``, ``subject``, ``observed`` and ``passed``.

    Volume checks pass if the count is positive; the fact count must also not exceed the silver
    row count. All other checks count violations and pass at zero.
    """
    orphan_checks = {
        ("orphans", key): F.expr(f"count_if(key_column = '{key}')") for key in FACT_KEYS
    }
    checks_df = union_all(
        [
            _run_silver_checks(silver),
            _run_fact_checks(star.facts),
            _count_duplicate_ids("annonces_clean", silver),
            _count_duplicate_ids("fact_annonces", star.facts),
            _compute_check_metrics(orphan_keys(star), orphan_checks),
            *(
                _run_dimension_checks(table, star.table(table))
                for table in FACT_KEYS.values()
            ),
        ]
    )
    passed_expr = (
        "CASE WHEN family != 'volume' THEN observed = 0 "
        f"WHEN subject = 'fact_annonces' THEN observed BETWEEN 1 AND {silver.count()} "
        "ELSE observed > 0 END"
    )
    return checks_df.withColumn("passed", F.expr(passed_expr))


def summarize_checks_by_family(checks_df: DataFrame) -> DataFrame:
    """Return the check count, failure count and pass status for each check family."""
    return checks_df.groupBy("family").agg(
        F.expr("count(*) AS checks"),
        F.expr("count_if(NOT passed) AS failures"),
        F.expr("bool_and(passed) AS passed"),
    )


def report_validation_result(checks_df: DataFrame) -> bool:
    """Log the overall result of ``run_checks`` and return whether every check passed."""
    families = summarize_checks_by_family(checks_df).collect()
    failed = sorted(row.family for row in families if not row.passed)
    if failed:
        log.warning(
            "%d of %d families of checks failed: %s", len(failed), len(families), failed
        )
    else:
        log.info("all %d families of checks passed", len(families))
    return not failed


def summarize(silver: DataFrame, star: Star) -> DataFrame:
    """Return a one-row summary of layer row counts, anomalies, cities, dates and prices."""
    anomalies_df = (
        star.table("dim_anomalies")
        .filter("is_anomaly")
        .select("anomalie_id", "is_anomaly")
    )
    fact_stats_df = lookup(
        star.facts, anomalies_df, ["anomalie_id"], spread_by=stored_row_position()
    ).selectExpr(
        "count(*) AS gold_rows",
        "count(is_anomaly) AS anomalies",
        "min(prix) AS min_prix",
        "bigint(round(try_divide(sum(prix), count(prix)))) AS mean_prix",
        "max(prix) AS max_prix",
    )
    return fact_stats_df.select(
        silver.agg(F.count("*")).scalar().alias("silver_rows"),
        "gold_rows",
        "anomalies",
        F.expr("try_divide(100 * anomalies, gold_rows) AS anomaly_pct"),
        star.table("dim_localisation")
        .agg(F.count_distinct("ville"))
        .scalar()
        .alias("cities"),
        star.table("dim_date").agg(F.count("*")).scalar().alias("dates"),
        "min_prix",
        "mean_prix",
        "max_prix",
    )


def reconcile(
    silver: DataFrame, facts_df: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return ids missing from silver or gold, or with mismatched prices, each with a ``status``."""
    silver_agg_df = (
        silver.dropna(subset="annonce_id")
        .groupBy("annonce_id")
        .agg(
            F.count("*").alias("silver_rows"),
            finite_or_null(F.min_by("prix", "row_id")).alias("silver_prix"),
        )
    )
    gold_agg_df = facts_df.groupBy("annonce_id").agg(
        F.count("*").alias("gold_rows"), F.min("prix").alias("gold_prix")
    )
    # Compare as decimals: floating-point error could push a rounding difference above half a cent.
    price_diff = "abs(try_cast(silver_prix AS decimal(35, 20)) - gold_prix)"
    status = F.expr(
        "CASE WHEN gold_rows = 0 THEN 'missing_in_gold' "
        "WHEN silver_rows = 0 THEN 'missing_in_silver' "
        "WHEN isnull(silver_prix) AND isnull(gold_prix) THEN NULL "
        f"WHEN nvl({price_diff} > {tolerance}BD, true) THEN 'price_differs' END AS status"
    )
    return (
        silver_agg_df.join(gold_agg_df, "annonce_id", "full")
        .fillna(0, ["silver_rows", "gold_rows"])
        .select(
            "annonce_id", status, "silver_rows", "gold_rows", "silver_prix", "gold_prix"
        )
        .dropna(subset="status")
    )
