"""Read a warehouse as a star schema, regardless of its storage layout."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions.columns import all_of
from immolake.operators.joins import lookup, stored_row_position
from immolake.plans.warehouse.dimensions import LOCATION, PROPERTY, read_dimension
from immolake.schema import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    DETAIL_FLAGS,
    EXPORT_COLUMNS,
    FACT_KEYS,
    PLACE_COLUMNS,
    PROPERTY_COLUMNS,
)
from immolake.sources.sizing import is_small
from immolake.sources.store import Store
from immolake.sources.tables import read_table

# Dimension attributes for each foreign key of the fact table, excluding the anomaly key.
_ATTRIBUTES_BY_KEY = {
    "date_id": DATE_COLUMNS,
    "localisation_id": PLACE_COLUMNS,
    "bien_id": PROPERTY_COLUMNS,
    "transaction_id": ("transaction",),
    "prix_category_id": CATEGORY_COLUMNS,
}


class Star:
    """Star schema view of the fact table, its six dimensions and the anomaly flag sub-dimension."""

    def __init__(self, reader: Callable[[str], DataFrame]):
        self.table = cache(reader)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Create a star from the warehouse tables in a data directory."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_store(cls, store: Store) -> "Star":
        """Create a star from a store's gold layer."""
        return cls.from_snowflake(store.read)

    @classmethod
    def from_snowflake(cls, reader: Callable[[str], DataFrame]) -> "Star":
        """Create a star from the 13 gold tables, denormalizing location and property dimensions."""
        snowflaked_dims = {
            dimension.table: dimension for dimension in (LOCATION, PROPERTY)
        }

        def read_denormalized(name: str) -> DataFrame:
            return (
                read_dimension(reader, snowflaked_dims[name])
                if name in snowflaked_dims
                else reader(f"gold.{name}")
            )

        return cls(read_denormalized)

    def replacing(self, name: str, df: DataFrame) -> "Star":
        """Return a copy of this star with the named table replaced by ``df``."""
        return Star(
            lambda table_name: df if table_name == name else self.table(table_name)
        )

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_annonces")

    def with_attributes(
        self,
        attributes: Iterable[str],
        how: str = "left",
        where: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the facts with the requested attributes, joining only the required dimensions.

        ``where`` maps attributes to filter conditions. Filtered dimensions are joined first to
        reduce the rows joined to the anomaly dimension, which grows with the fact table. The
        remaining dimensions are joined last to keep rows narrow in the anomaly join's shuffle.
        """
        requested = set(attributes)
        pending_filters = dict(where or {})
        join_keys = [
            key
            for key, columns in _ATTRIBUTES_BY_KEY.items()
            if requested.intersection(columns)
        ]
        shared_dims = {key: self.table(FACT_KEYS[key]) for key in join_keys}
        dim_filters = {
            key: all_of(
                pending_filters.pop(name)
                for name in dim_df.columns
                if name in pending_filters
            )
            for key, dim_df in shared_dims.items()
            if pending_filters and pending_filters.keys() & set(dim_df.columns)
        }
        anomaly_dims = {}
        if requested & {"is_anomaly", *DETAIL_FLAGS}:
            anomaly_dims["anomalie_id"] = self.table("dim_anomalies").drop("annonce_id")
        if requested.intersection(DETAIL_FLAGS):
            anomaly_dims["detail_id"] = self.table("subdim_anomalie_detail")

        df = (
            self._near_dates(dim_filters["date_id"])
            if "date_id" in dim_filters
            else self.facts
        )
        position_column = None if is_small(df) else "_position"
        df = (
            df.withColumn(position_column, stored_row_position())
            if position_column
            else df
        )
        for key, dim_df in (
            dict.fromkeys(dim_filters) | anomaly_dims | shared_dims
        ).items():
            df = lookup(df, dim_df, [key], how, spread_by=position_column)
            if key in dim_filters:
                df = df.filter(dim_filters[key])
        df = df.drop(position_column) if position_column else df
        return df.filter(all_of(pending_filters.values())) if pending_filters else df

    def _near_dates(self, condition: Column) -> DataFrame:
        """Prefilter facts to the date key range matching ``condition`` to enable data skipping."""
        dates_df = self.table("dim_date")
        null_date_df = dates_df.sparkSession.range(1).select()
        matched_df = dates_df.unionByName(
            null_date_df, allowMissingColumns=True
        ).filter(condition)
        bounds_df = matched_df.selectExpr(
            "min(date_id)", "max(date_id)", "bool_or(date_id IS NULL)"
        )
        min_date_id, max_date_id, matches_null_date = bounds_df.first()
        in_range = F.col("date_id").between(min_date_id, max_date_id)
        return self.facts if matches_null_date else self.facts.filter(in_range)

    def flatten(self) -> DataFrame:
        """Return the 22-column export by inner joining the facts to all six dimensions."""
        return self.with_attributes(EXPORT_COLUMNS, "inner").select(*EXPORT_COLUMNS)
