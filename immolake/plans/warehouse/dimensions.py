"""Snowflake schema dimensions and surrogate key assignment."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.functions.dates import calendar_parts
from immolake.operators.dedup import distinct_rows, last_per_key
from immolake.operators.joins import lookup
from immolake.operators.ordering import add_row_number
from immolake.rules import UNKNOWN
from immolake.schema import (
    CATEGORY_COLUMNS,
    DETAIL_FLAGS,
    PLACE_COLUMNS,
    PROPERTY_COLUMNS,
    ROOM_COLUMNS,
)
from immolake.session import run_concurrently
from immolake.sources.store import Snapshot, Store


@dataclass(frozen=True)
class Dimension:
    """A dimension table with natural key ``columns`` and surrogate key ``key``.

    Keys are assigned in sort order (nulls last) if ``is_sorted``, otherwise by first occurrence.
    The stored table replaces the columns of its subdimensions (``parts``) with foreign keys.
    """

    table: str
    key: str
    columns: tuple[str, ...]
    is_sorted: bool = False
    parts: tuple["Dimension", ...] = ()


CITY = Dimension("subdim_ville", "ville_id", ("ville",), is_sorted=True)
DISTRICT = Dimension("subdim_quartier", "quartier_id", ("quartier",), is_sorted=True)
PROPERTY_TYPE = Dimension("subdim_type_bien", "type_id", ("type_bien",), is_sorted=True)
CONSTRUCTION_YEAR = Dimension(
    "subdim_construction", "construction_id", ("annee_construction",), is_sorted=True
)
ROOMS = Dimension("subdim_caracteristique", "caracteristique_id", ROOM_COLUMNS)
ANOMALY_DETAIL = Dimension("subdim_anomalie_detail", "detail_id", DETAIL_FLAGS)

DATE = Dimension("dim_date", "date_id", ("date_publication",))
LOCATION = Dimension(
    "dim_localisation", "localisation_id", PLACE_COLUMNS, parts=(CITY, DISTRICT)
)
PROPERTY = Dimension(
    "dim_bien",
    "bien_id",
    PROPERTY_COLUMNS,
    parts=(PROPERTY_TYPE, CONSTRUCTION_YEAR, ROOMS),
)
TRANSACTION = Dimension(
    "dim_transaction", "transaction_id", ("transaction",), is_sorted=True
)
CATEGORY = Dimension(
    "dim_category", "prix_category_id", CATEGORY_COLUMNS, is_sorted=True
)

# Unlike the other dimensions, this has one row per listing and is as large as the fact table.
ANOMALY = Dimension(
    "dim_anomalies",
    "anomalie_id",
    ("annonce_id", "is_anomaly", *DETAIL_FLAGS),
    parts=(ANOMALY_DETAIL,),
)

SHARED_DIMENSIONS = (DATE, LOCATION, PROPERTY, TRANSACTION, CATEGORY)
DIMENSIONS = (*SHARED_DIMENSIONS, ANOMALY)
SUB_DIMENSIONS = tuple(subdim for dimension in DIMENSIONS for subdim in dimension.parts)

_CATEGORY_RENAMES = {
    "categorie_prix": "prix_category",
    "categorie_surface": "surface_category",
}
_LABEL_COLUMNS = (
    *PLACE_COLUMNS,
    "type_bien",
    "transaction",
    *_CATEGORY_RENAMES.values(),
)
_FLAG_COLUMNS = (*DETAIL_FLAGS, "luxury", "is_anomaly")


def conform(silver: DataFrame) -> DataFrame:
    """Apply warehouse column names and default missing labels to ``unknown`` and flags to false."""
    renamed_df = silver.withColumnsRenamed(_CATEGORY_RENAMES)
    existing_cols = set(renamed_df.columns)
    defaults = {
        **dict.fromkeys(_LABEL_COLUMNS, f"'{UNKNOWN}'"),
        **dict.fromkeys(_FLAG_COLUMNS, "false"),
    }
    return renamed_df.withColumns(
        {
            name: F.expr(
                f"coalesce({name}, {default})" if name in existing_cols else default
            )
            for name, default in defaults.items()
        }
    )


def assign_surrogate_keys(
    dimension: Dimension, df: DataFrame, start: int = 1
) -> DataFrame:
    """Return the distinct members in ``df``, each with a surrogate key and its lowest ``row_id``."""
    members = distinct_rows(df, dimension.columns, "row_id").drop("copies")
    sort_cols = (
        [F.asc_nulls_last(name) for name in dimension.columns]
        if dimension.is_sorted
        else []
    )
    return add_row_number(members, sort_cols or ["row_id"], dimension.key, start)


def assign_anomaly_keys(df: DataFrame) -> DataFrame:
    """Return the first ``row_id`` per listing ID, with an ``anomalie_id`` assigned in source order.

    Only IDs are shuffled and sorted here, so full rows are shuffled once, when joined to the result.
    """
    first_row_ids = df.groupBy("annonce_id").agg(F.min("row_id").alias("row_id"))
    return add_row_number(first_row_ids.select("row_id"), ["row_id"], ANOMALY.key)


def join_dimension_keys(
    df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame], how: str = "left"
) -> DataFrame:
    """Add each dimension's surrogate key using a null-safe join on its natural key."""
    for dimension, dimension_df in dimension_dfs.items():
        lookup_df = dimension_df.select(dimension.key, *dimension.columns)
        df = lookup(
            df, lookup_df, dimension.columns, how, null_safe=True, spread_by="row_id"
        )
    return df


def prefer_luxury(listings: DataFrame) -> DataFrame:
    """Deduplicate categories by price and surface category, preferring the luxury variant."""
    categories = distinct_rows(listings, CATEGORY.columns, "row_id")
    return last_per_key(categories, ["prix_category", "surface_category"], "luxury")


def stage_dimension(
    store: Store, dimension: Dimension, members: DataFrame
) -> list[Snapshot]:
    """Stage a dimension table and its subdimension tables.

    Subdimensions are derived from the keyed ``members`` to avoid rescanning the listings.
    """

    def stage_subdim(subdim: Dimension) -> Snapshot:
        return stage_dimension(store, subdim, assign_surrogate_keys(subdim, members))[
            -1
        ]

    subdim_snapshots = run_concurrently(
        store.spark, [partial(stage_subdim, subdim) for subdim in dimension.parts]
    )
    subdim_dfs = {
        subdim: store.read_snapshot(snapshot.path)
        for subdim, snapshot in zip(dimension.parts, subdim_snapshots, strict=True)
    }
    subdim_cols = {name for subdim in dimension.parts for name in subdim.columns}
    dimension_df = join_dimension_keys(members, subdim_dfs).select(
        dimension.key,
        *(subdim.key for subdim in dimension.parts),
        *(name for name in dimension.columns if name not in subdim_cols),
    )
    if dimension == DATE:
        dimension_df = dimension_df.withColumns(calendar_parts("date_publication"))
    return [*subdim_snapshots, store.stage(f"gold.{dimension.table}", dimension_df)]


def read_dimension(
    read_table: Callable[[str], DataFrame], dimension: Dimension
) -> DataFrame:
    """Read a dimension and join its subdimensions, using ``read_table`` to load tables by name."""
    df = read_table(f"gold.{dimension.table}")
    for subdim in dimension.parts:
        df = lookup(
            df,
            read_table(f"gold.{subdim.table}"),
            [subdim.key],
            spread_by=dimension.key,
        )
    return df
