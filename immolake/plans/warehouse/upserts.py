"""Upsert a new silver load into an existing warehouse, preserving its surrogate keys."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.dedup import distinct_rows, last_per_key
from immolake.operators.joins import lookup
from immolake.plans.warehouse import dimensions as dims
from immolake.plans.warehouse.gold import with_fact_measures
from immolake.plans.warehouse.star import Star
from immolake.schema import FACT_COLUMNS, FACT_KEYS, MEASURE_TYPES
from immolake.sources.scratch import materialize
from immolake.sources.store import Store

# Building age depends on the load year, so it is excluded from the join key.
_PROPERTY_WITHOUT_AGE = replace(
    dims.PROPERTY,
    columns=tuple(name for name in dims.PROPERTY.columns if name != "age_estime"),
)
_LOOKUP_DIMENSIONS = (
    dims.DATE,
    dims.LOCATION,
    _PROPERTY_WITHOUT_AGE,
    dims.TRANSACTION,
    dims.CATEGORY,
)

log = logging.getLogger(__name__)


def merge_members(
    dimension: dims.Dimension, existing_df: DataFrame, silver: DataFrame
) -> DataFrame:
    """Append new members from silver, flagged ``is_new``, with the next surrogate keys."""
    columns = (dimension.key, *dimension.columns)
    max_key = existing_df.agg(F.max(dimension.key)).first()[0] or 0
    incoming_df = distinct_rows(dims.conform(silver), dimension.columns, "row_id")
    unmatched_df = lookup(
        incoming_df, existing_df, dimension.columns, "left_anti", null_safe=True
    )
    new_members_df = dims.assign_surrogate_keys(
        dimension, unmatched_df, start=max_key + 1
    )
    return existing_df.selectExpr(*columns, "false AS is_new").union(
        new_members_df.selectExpr(*columns, "true AS is_new")
    )


def _build_key_lookup(
    dim_df: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    """Return the lowest key per combination of ``columns`` to prevent join fan-out."""
    return dim_df.groupBy(*columns).agg(F.min(key).alias(key))


def build_incoming_facts(star: Star, silver: DataFrame) -> DataFrame:
    """Build a fact from the latest silver row per id. Unmatched dimension keys are null."""
    conformed_df = with_fact_measures(dims.conform(silver.dropna(subset="annonce_id")))
    key_lookups = {
        d: _build_key_lookup(star.table(d.table), d.key, d.columns)
        for d in _LOOKUP_DIMENSIONS
    }
    # Replace attributes with surrogate keys before the shuffle to reduce row width.
    keyed_df = dims.join_dimension_keys(conformed_df, key_lookups).select(
        "annonce_id",
        "row_id",
        *(dimension.key for dimension in _LOOKUP_DIMENSIONS),
        *MEASURE_TYPES
    )
    latest_df = last_per_key(keyed_df, ["annonce_id"], "row_id")
    anomaly_keys_df = _build_key_lookup(
        star.table("dim_anomalies"), "anomalie_id", ("annonce_id",)
    )
    return latest_df.join(anomaly_keys_df, "annonce_id", "left").select(*FACT_COLUMNS)


def merge_facts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge into one fact per id, with an ``action`` of ``inserted``, ``updated`` or ``kept``.

    Deduplication already partitions both sides by id, so the join needs no extra shuffle.
    """
    fact_struct = F.struct(*FACT_COLUMNS[1:])
    old_df = existing_df.dropDuplicates(["annonce_id"]).select(
        "annonce_id", fact_struct.alias("old")
    )
    new_df = incoming_df.select("annonce_id", fact_struct.alias("new"))
    merged_df = old_df.join(new_df, "annonce_id", "full").selectExpr(
        "annonce_id",
        "coalesce(new, old) AS fact",
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END "
        "AS action",
    )
    return merged_df.select("annonce_id", "fact.*", "action")


def upsert_facts(store: Store, table: str, star: Star, silver: DataFrame) -> DataFrame:
    """Upsert silver into the stored fact ``table``, initializing it from ``star.facts`` if absent.

    Returns the merged facts with an ``action`` column, which is not persisted. Logs the number of
    incoming listings with no matching dimension row for each foreign key.
    """
    existing_df = store.read(table) if store.location(table) else star.facts
    merged_df = materialize(
        merge_facts(existing_df, build_incoming_facts(star, silver))
    )
    store.replace(table, merged_df.select(*FACT_COLUMNS))
    null_count_exprs = [F.count_if(F.isnull(key)).alias(key) for key in FACT_KEYS]
    unmatched_counts = (
        merged_df.filter("action != 'kept'").agg(*null_count_exprs).first()
    )
    if any(unmatched_counts):
        log.warning(
            "incoming listings without a dimension row: %s", unmatched_counts.asDict()
        )
    return merged_df
