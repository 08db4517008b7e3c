"""Standalone cleaning steps for listings, orchestrated by the ``silver`` module."""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.columns import ColumnOrName, first_matching_label, is_true
from immolake.functions.dates import calendar_labels
from immolake.functions.numeric import (
    bin_by_edges,
    building_age,
    truncate_to_int,
    unit_price,
)
from immolake.functions.parsing import parse_date, parse_number
from immolake.functions.text import (
    canonicalize,
    first_matching_keyword,
    normalize_text,
    strip_accents,
)
from immolake.operators.impute import (
    fill_from_groups,
    compute_group_medians,
    group_modes,
)
from immolake.operators.joins import recode
from immolake.operators.outliers import Fences
from immolake.operators.quantiles import Quantiles, collect_quantiles
from immolake.rules import (
    CITY_PATTERNS,
    DEFAULT_RULES,
    PRICE_CLASSES,
    RENTAL,
    SALE,
    SURFACE_CLASSES,
    TRANSACTIONS,
    TYPE_KEYWORDS,
    UNKNOWN,
    CleaningRules,
)
from immolake.schema import ANOMALY_FLAGS, NUMERIC_COLUMNS, ROOM_COLUMNS
from immolake.sources.scratch import materialize
from immolake.sources.sizing import materialize_for_join

IMPUTATION_GROUP_KEYS = ("ville", "type_bien")
GLOBAL_OUTLIER_COLUMNS = ("surface", *ROOM_COLUMNS)

log = logging.getLogger(__name__)


def standard_city(city: ColumnOrName) -> Column:
    """Standardize a city name: trim, lowercase, strip accents and resolve known aliases."""
    return canonicalize(strip_accents(normalize_text(city)), CITY_PATTERNS)


_COLUMN_PARSERS = {
    "date_publication": parse_date,
    "type_bien": normalize_text,
    "transaction": normalize_text,
    **dict.fromkeys(NUMERIC_COLUMNS, parse_number),
}


def standardize(raw: DataFrame, *columns: str) -> DataFrame:
    """Parse or normalize the given raw columns, defaulting to all supported columns."""
    if "ville" in columns or not columns:
        raw = recode(raw, "ville", standard_city)
    columns_to_parse = [name for name in columns or _COLUMN_PARSERS if name != "ville"]
    return raw.withColumns(
        {name: _COLUMN_PARSERS[name](name) for name in columns_to_parse}
    )


def infer_property_type() -> Column:
    """Return the declared property type, falling back to a keyword match on the title."""
    return F.coalesce("type_bien", first_matching_keyword("titre", TYPE_KEYWORDS))


def sales_and_rentals(listings: DataFrame) -> DataFrame:
    """Filter to sales and rentals, dropping null and unrecognized transaction types."""
    return listings.filter(F.col("transaction").isin(*TRANSACTIONS))


def prices_by_transaction() -> dict[str, Column]:
    """Return one price column per transaction type, null for rows of any other type."""
    transaction = F.col("transaction")
    price = F.col("prix")
    return {label: F.when(transaction == label, price) for label in TRANSACTIONS}


def infer_transaction_from_price(listings: DataFrame) -> Column:
    """Infer the transaction type using price thresholds derived from the labelled ``listings``.

    Prices up to half the 0.6 quantile of rents are rentals. Prices of at least twice the 0.4
    quantile of sale prices are sales. Anything in between is null.
    """
    quantiles = collect_quantiles(listings, prices_by_transaction(), (0.4, 0.6))
    price = F.col("prix")
    return first_matching_label(
        {
            RENTAL: price <= F.lit(quantiles[RENTAL][0.6]) * 0.5,
            SALE: price >= F.lit(quantiles[SALE][0.4]) * 2.0,
        }
    )


def resolve_transactions(listings: DataFrame) -> DataFrame:
    """Impute missing transaction types from price, then filter to sales and rentals.

    Adds an ``imputed`` flag and logs the number of dropped rows.
    """
    labelled = listings.withColumns(
        {
            "transaction": F.coalesce(
                "transaction", infer_transaction_from_price(listings)
            ),
            "imputed": F.isnull("transaction"),
        }
    )
    dropped_count = labelled.filter(
        ~is_true(F.col("transaction").isin(*TRANSACTIONS))
    ).count()
    level = logging.WARNING if dropped_count else logging.INFO
    log.log(level, "dropped %d rows that are neither sales nor rentals", dropped_count)
    return sales_and_rentals(labelled)


def infer_transaction_from_rank(listings: DataFrame) -> Column:
    """Infer each row's transaction type from its price percentile, ignoring the declared type.

    The bottom 40% of prices are rentals and the top 40% are sales. The remaining rows get the
    more frequently assigned label.
    """
    thresholds = collect_quantiles(listings, {"prix": "prix"}, (0.4, 0.6))["prix"]
    price = F.col("prix")
    label = first_matching_label(
        {RENTAL: price <= thresholds[0.4], SALE: price >= thresholds[0.6]}
    )
    majority_label = (
        group_modes(listings.select(label.alias("label")), "label").first().label
    )
    return label.otherwise(majority_label)


def compute_district_modes(listings: DataFrame) -> DataFrame:
    """Compute the most frequent district per city, defaulting to ``unknown``."""
    return materialize_for_join(
        group_modes(listings, "quartier", ["ville"], default=UNKNOWN)
    )


def compute_imputation_values(listings: DataFrame) -> DataFrame:
    """Materialize room and floor medians and the construction year mode per imputation group."""
    medians = compute_group_medians(listings, ROOM_COLUMNS, IMPUTATION_GROUP_KEYS)
    year_modes = group_modes(listings, "annee_construction", IMPUTATION_GROUP_KEYS)
    return materialize(year_modes.join(medians, list(IMPUTATION_GROUP_KEYS), "full"))


def impute_rooms_and_year(
    listings: DataFrame, usual: DataFrame, fractional: Collection[str] = ()
) -> DataFrame:
    """Impute room counts, floor and construction year from the per-group values in ``usual``.

    These columns are truncated to integers unless listed in ``fractional``.
    """
    imputed = fill_from_groups(listings, usual, IMPUTATION_GROUP_KEYS)
    int_columns = [
        name for name in (*ROOM_COLUMNS, "annee_construction") if name not in fractional
    ]
    return imputed.withColumns({name: truncate_to_int(name) for name in int_columns})


def compute_market_quantiles(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> dict[str, Quantiles]:
    """Compute all quantiles needed for outlier flags and price classes in a single scan."""
    series = {
        **prices_by_transaction(),
        **{name: name for name in ("prix", *GLOBAL_OUTLIER_COLUMNS)},
    }
    return collect_quantiles(listings, series, (0.25, 0.5, 0.75, rules.luxury_quantile))


def flag_suspicious_values(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return flags for prices and surface areas below the minimum plausible values."""
    return {
        "suspicious_price": is_true(F.col("prix") < rules.min_price),
        "suspicious_surface": is_true(F.col("surface") < rules.min_surface),
    }


def flag_anomalies(
    listings: DataFrame,
    quantiles: Mapping[str, Quantiles],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Add outlier, consistency, luxury and suspicious-value flags, plus an overall ``is_anomaly``.

    Price fences are per transaction type, since any sale price would be an outlier among rents.
    """
    build_fences = partial(Fences.of, multiplier=rules.iqr_multiplier)
    price, surface = F.col("prix"), F.col("surface")
    is_sale = F.col("transaction") == SALE
    no_bathroom = (F.col("nb_salles_bain") == 0) & (
        surface > rules.max_surface_without_bathroom
    )
    no_bedroom = (F.col("nb_chambres") == 0) & (
        surface > rules.max_surface_without_bedroom
    )
    is_sale_outlier, is_rent_outlier = (
        build_fences(quantiles[label]).exclude(price) for label in (SALE, RENTAL)
    )
    flags = {
        "prix_outlier": F.when(is_sale, is_sale_outlier).otherwise(is_rent_outlier),
        **{
            f"{name}_outlier": build_fences(quantiles[name]).exclude(name)
            for name in GLOBAL_OUTLIER_COLUMNS
        },
        "logic_anomaly": is_true(no_bathroom | no_bedroom),
        "luxury": is_true(price > quantiles["prix"][rules.luxury_quantile]),
        **flag_suspicious_values(rules),
    }
    return listings.withColumns(flags).withColumn(
        "is_anomaly", F.expr(" OR ".join(ANOMALY_FLAGS))
    )


def add_features(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add price per square metre, building age, size class and calendar labels."""
    size_class = bin_by_edges("surface", rules.surface_class_edges, SURFACE_CLASSES)
    return listings.withColumn(
        "prix_par_m2", unit_price("prix", "surface")
    ).withColumns(
        {
            "prix_par_m2_broken": is_true(F.col("prix_par_m2") < rules.min_unit_price),
            "age_estime": building_age("annee_construction", rules.as_of_year),
            "categorie_surface": F.when(F.col("surface") > 0, size_class),
            **calendar_labels("date_publication"),
        }
    )


def classify_price(quantiles: Quantiles) -> Column:
    """Bin prices into classes by quartile, returning null for negative prices."""
    edges = [quantiles[0.25], quantiles[0.5], quantiles[0.75]]
    return F.when(F.col("prix") >= 0, bin_by_edges("prix", edges, PRICE_CLASSES))
