"""Gold layer job: build and validate a 13-table snowflake schema and flat export from silver."""

from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.columns import first_matching_label, is_true
from immolake.functions.numeric import overflows, to_decimal
from immolake.operators.constraints import (
    ConstraintError,
    enforce,
    key_violations,
    measure_checks,
    uniqueness_violations,
)
from immolake.operators.joins import lookup
from immolake.plans.warehouse import dimensions as dims
from immolake.plans.warehouse.star import Star
from immolake.rules import TRANSACTIONS
from immolake.schema import (
    EXPORT_TYPES,
    FACT_COLUMNS,
    FACT_KEYS,
    FACT_TABLE,
    MEASURE_TYPES,
    SILVER_TABLE,
    TEXT_WIDTHS,
    to_ddl,
)
from immolake.session import run_concurrently
from immolake.sources import audit
from immolake.sources.csv_files import read_csv
from immolake.sources.scratch import materialize
from immolake.sources.store import Snapshot, Store

FLAT_EXPORT = "gold.flat_export_csv"
QUARANTINE_TABLE = "audit.gold_set_aside"

_REQUIRED_COLUMNS = ("annonce_id", "date_publication")
_FREE_TEXT_COLUMNS = ("annonce_id", "ville", "quartier", "type_bien")


def _exceeds_max_length(name: str) -> Column:
    return F.expr(f"length({name}) > {TEXT_WIDTHS[name]}")


def get_rejection_reason() -> Column:
    """Return a column with each silver row's first rejection reason, or null if it is valid."""
    return first_matching_label(
        {
            **{f"null_{name}": F.isnull(name) for name in _REQUIRED_COLUMNS},
            "invalid_transaction": ~is_true(F.col("transaction").isin(*TRANSACTIONS)),
            **{
                f"long_{name}": _exceeds_max_length(name) for name in _FREE_TEXT_COLUMNS
            },
            **{
                f"huge_{name}": overflows(name, dtype)
                for name, dtype in MEASURE_TYPES.items()
            },
        }
    )


def with_fact_measures(df: DataFrame) -> DataFrame:
    """Round measures to the fact table's decimal types; non-finite or overflowing ones are null."""
    return df.withColumns(
        {name: to_decimal(name, dtype) for name, dtype in MEASURE_TYPES.items()}
    )


def split_valid_and_rejected(
    silver: DataFrame, reason: Column
) -> tuple[DataFrame, DataFrame]:
    """Split silver into valid listings and rejected rows with their rejection reasons.

    Listings are deduplicated by id, keeping the first row whose ``reason`` is null. They are
    conformed and include ``anomalie_id``, so the anomaly dimension and the fact table are both
    projections of them. This avoids joining the two largest warehouse tables during the build.
    """
    labeled_df = silver.withColumn("reason", reason)
    columns = chain.from_iterable(dimension.columns for dimension in dims.DIMENSIONS)
    conformed_df = dims.conform(labeled_df).select(
        "row_id", "reason", *columns, *MEASURE_TYPES
    )
    anomaly_keys_df = dims.assign_anomaly_keys(labeled_df.filter("reason IS NULL"))
    keyed_df = materialize(
        with_fact_measures(lookup(conformed_df, anomaly_keys_df, ["row_id"]))
    )
    rejected_df = keyed_df.filter("anomalie_id IS NULL").selectExpr(
        "row_id", "annonce_id", "coalesce(reason, 'repeated_annonce_id') AS reason"
    )
    return keyed_df.filter("anomalie_id IS NOT NULL"), rejected_df


def stage_snowflake(
    store: Store, listings_df: DataFrame, luxury_priority: bool = False
) -> list[Snapshot]:
    """Stage all 13 tables and return their snapshots, with the fact table last.

    ``listings_df`` holds the valid listings from ``split_valid_and_rejected``.

    With ``luxury_priority``, the category dimension keeps one row per price and surface category
    pair, and non-luxury listings that share a pair with a luxury listing get no fact row. Use it
    only to reconcile with a warehouse built that way.
    """

    def build_members(dimension: dims.Dimension) -> DataFrame:
        prioritize_luxury = luxury_priority and dimension == dims.CATEGORY
        source_df = (
            dims.prefer_luxury(listings_df) if prioritize_luxury else listings_df
        )
        return dims.assign_surrogate_keys(dimension, source_df)

    member_dfs = run_concurrently(
        store.spark,
        [partial(build_members, dimension) for dimension in dims.SHARED_DIMENSIONS],
    )
    members_by_dimension = dict(zip(dims.SHARED_DIMENSIONS, member_dfs, strict=True))

    def stage_facts() -> list[Snapshot]:
        facts_df = dims.join_dimension_keys(
            listings_df, members_by_dimension, "inner" if luxury_priority else "left"
        )
        # Sort by date key so date filters can skip most of each file using Parquet statistics.
        facts_df = facts_df.select(*FACT_COLUMNS).sortWithinPartitions(dims.DATE.key)
        return [store.stage(FACT_TABLE, facts_df)]

    writes = [
        partial(dims.stage_dimension, store, dimension, members_df)
        for dimension, members_df in {
            **members_by_dimension,
            dims.ANOMALY: listings_df,
        }.items()
    ]
    return list(
        chain.from_iterable(run_concurrently(store.spark, [*writes, stage_facts]))
    )


def validate_key_constraints(tables: dict[str, DataFrame]) -> None:
    """Raise ``ConstraintError`` on any primary key, foreign key or unique constraint violation."""
    facts_df = tables[FACT_TABLE]
    primary_keys = []
    foreign_keys = [(facts_df, list(FACT_KEYS))]
    unique_keys = {FACT_TABLE: (facts_df, ["annonce_id"])}
    for dimension in (*dims.DIMENSIONS, *dims.SUB_DIMENSIONS):
        name = f"gold.{dimension.table}"
        dim_df = tables[name]
        primary_keys.append((dim_df, dimension.key))
        if dimension.parts:
            foreign_keys.append((dim_df, [subdim.key for subdim in dimension.parts]))
        attributes = [column for column in dim_df.columns if column != dimension.key]
        unique_keys[name] = (
            dim_df,
            ["annonce_id"] if dimension == dims.ANOMALY else attributes,
        )
    enforce(
        key_violations(primary_keys, foreign_keys).union(
            uniqueness_violations(unique_keys)
        )
    )


def export_flat(store: Store, star: Star) -> Snapshot:
    """Overwrite the store's flat CSV export with the denormalized rows of ``star``."""
    return store.replace(FLAT_EXPORT, star.flatten())


def import_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read the flat export at ``path`` using the warehouse column types."""
    return read_csv(spark, path, to_ddl(EXPORT_TYPES))


def load_gold(
    store: Store, silver: DataFrame | None = None, luxury_priority: bool = False
) -> Snapshot:
    """Rebuild the warehouse and its export from ``silver`` or the stored silver table.

    Invalid rows and later duplicates of an id are quarantined in ``audit.gold_set_aside`` with a
    rejection reason. Nothing is published until all 13 tables pass validation.
    """

    def load() -> Snapshot:
        source_df = store.read(SILVER_TABLE) if silver is None else silver
        valid_df, rejected_df = split_valid_and_rejected(
            source_df, get_rejection_reason()
        )
        snapshots, quarantine_snapshot = run_concurrently(
            store.spark,
            [
                lambda: stage_snowflake(store, valid_df, luxury_priority),
                lambda: store.stage(QUARANTINE_TABLE, rejected_df),
            ],
        )
        tables = {
            snapshot.table: store.read_snapshot(snapshot.path) for snapshot in snapshots
        }
        star = Star.from_snowflake(tables.get)
        export_snapshot, _ = run_concurrently(
            store.spark,
            [
                lambda: store.stage(FLAT_EXPORT, star.flatten()),
                lambda: validate_key_constraints(tables),
            ],
        )
        store.publish(quarantine_snapshot, *snapshots, export_snapshot)
        return replace(
            snapshots[-1], metrics={"rows_set_aside": quarantine_snapshot.rows}
        )

    return audit.run_audited(store, FACT_TABLE, load)


def build_constraint_report(silver: DataFrame) -> DataFrame:
    """Count silver rows violating each gold not-null, unique, length and precision constraint."""
    columns = ("rule", "column_name", "violations")
    violations = {
        **{("not_null", name): F.isnull(name) for name in _REQUIRED_COLUMNS},
        **{("length", name): _exceeds_max_length(name) for name in TEXT_WIDTHS},
        **{
            ("precision", name): overflows(name, dtype)
            for name, dtype in MEASURE_TYPES.items()
        },
    }
    row_checks = {rule: F.count_if(condition) for rule, condition in violations.items()}
    unique_checks = {
        ("unique", "annonce_id"): F.expr(
            "count(annonce_id) - count(DISTINCT annonce_id)"
        )
    }
    report_df = measure_checks(silver, row_checks, columns).union(
        measure_checks(silver, unique_checks, columns)
    )
    return report_df.withColumn("passed", F.expr("violations = 0"))


def load_gold_strict(store: Store, silver: DataFrame) -> DataFrame:
    """Load gold only if silver satisfies every constraint, and return the constraint report.

    A rejected load leaves gold unchanged. Either outcome is recorded in the audit trail.
    """
    report_df = materialize(build_constraint_report(silver))
    try:
        enforce(report_df.filter("NOT passed").drop("passed"))
    except ConstraintError as error:
        audit.record(store, "gold", FACT_TABLE, None, f"load refused: {error}")
    else:
        load_gold(store, silver)
    return report_df
