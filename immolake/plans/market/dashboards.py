"""Persisted reporting tables that back the dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.functions.numeric import decimal_mean
from immolake.operators.joins import join_null_safe, lookup
from immolake.operators.quantiles import exact_quantiles, pooled_quantiles
from immolake.plans.market.measures import compute_measures
from immolake.plans.market.model import (
    get_market_listings,
    build_reporting_table,
    with_display_labels,
)
from immolake.plans.market.report import View
from immolake.plans.warehouse.star import Star
from immolake.schema import MEASURE_TYPES
from immolake.sources.scratch import materialize, scratch_scope
from immolake.sources.sizing import materialize_for_join
from immolake.sources.store import Store

REPORTING_TABLE = "reporting.listings"
MEASURES_TABLE = "reporting.measures"

DEFAULT_VIEW = View(by=("ville", "transaction"), grain="month", undated=True)


def refresh_reporting_table(store: Store, star: Star) -> DataFrame:
    """Overwrite the denormalized reporting table and return it."""
    store.replace(REPORTING_TABLE, build_reporting_table(star))
    return store.read(REPORTING_TABLE)


def refresh_measures(store: Store, star: Star, view: View = DEFAULT_VIEW) -> DataFrame:
    """Overwrite the measures table with all 41 measures for ``view`` and return it.

    Districts use the reporting table's display labels for grouping, filtering and output.
    """
    with scratch_scope(store.spark):
        store.replace(MEASURES_TABLE, compute_measures(with_display_labels(star), view))
    return store.read(MEASURES_TABLE)


def compute_slicer_totals(star: Star, slicers: Sequence[str]) -> DataFrame:
    """Compute KPIs for every grouping set of ``slicers``, as in ``GROUP BY CUBE``.

    ``cleared`` is the grouping ID: one bit per slicer, set when that slicer is rolled up, with the
    last slicer as the least significant bit. Listings are pre-aggregated by all slicers, so only
    the aggregated rows are replicated for each grouping set.
    """
    keys = ["cleared", *slicers]
    partial_aggregates = materialize(
        get_market_listings(star, [*slicers, "is_anomaly"])
        .groupBy(*slicers)
        .agg(
            F.expr("count(*) AS listings"),
            F.expr("count_if(is_anomaly) AS anomalies"),
            F.expr("sum(prix) AS price_total"),
            F.expr("count(prix) AS prices"),
            F.expr("sum(prix_par_m2) AS unit_total"),
            F.expr("count(prix_par_m2) AS units"),
        )
    )
    expanded = _expand_grouping_sets(
        partial_aggregates.withColumn("cell", F.struct(*slicers)), slicers
    )
    cube = materialize(
        expanded.groupBy(*keys)
        .agg(
            F.sum("listings").alias("listings"),
            decimal_mean(F.sum("price_total"), F.sum("prices")).alias("mean_prix"),
            decimal_mean(F.sum("unit_total"), F.sum("units")).alias("mean_unit_price"),
            F.sum("anomalies").alias("anomalies"),
        )
        .withColumn("slicing", F.monotonically_increasing_id())
    )

    group_mapping = materialize_for_join(
        lookup(expanded, cube, keys, null_safe=True).select("cell.*", "slicing")
    )
    listings = get_market_listings(star, slicers)
    medians = pooled_quantiles(
        listings, "prix", {"median_prix": 0.5}, group_mapping, "slicing"
    )
    measure_names = (
        "listings",
        "mean_prix",
        "median_prix",
        "mean_unit_price",
        "anomalies",
    )
    return cube.join(medians, "slicing", "left").select(*keys, *measure_names)


def summarize_flat_export(flat_export: DataFrame) -> DataFrame:
    """Aggregate a flat export by city and transaction for the single-table report."""
    keys = ["ville", "transaction"]
    valid_listings = flat_export.filter("prix_par_m2 IS NULL OR prix_par_m2 > 0")
    listings = materialize(valid_listings.select(*keys, "is_anomaly", *MEASURE_TYPES))
    means = {name: decimal_mean(F.sum(name), F.count(name)) for name in MEASURE_TYPES}
    aggregates = listings.groupBy(keys).agg(
        F.count("*").alias("listings"),
        means["prix"].alias("mean_prix"),
        means["surface"].alias("mean_surface"),
        means["prix_par_m2"].alias("mean_unit_price"),
        F.expr("count_if(is_anomaly) / count(*) AS anomaly_rate"),
    )
    medians = exact_quantiles(listings, "prix", {"median_prix": 0.5}, keys)
    measure_names = (
        "mean_prix",
        "median_prix",
        "mean_surface",
        "mean_unit_price",
        "anomaly_rate",
    )
    return join_null_safe(aggregates, medians, keys, "left").select(
        *keys, "listings", *measure_names
    )


def _expand_grouping_sets(df: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """Replicate each row per grouping set, nulling the slicers set in the ``cleared`` bitmask."""
    grouping_ids = F.expr(f"explode(sequence(0, {2 ** len(slicers) - 1}))")
    masked_columns = {
        name: F.expr(f"if(bit_get(cleared, {bit}) = 1, NULL, {name})")
        for bit, name in enumerate(reversed(slicers))
    }
    return df.withColumn("cleared", grouping_ids).withColumns(masked_columns)
