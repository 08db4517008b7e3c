"""Column names and types for every layer. French names come from the source listing feed."""

BRONZE_TABLE = "bronze.stg_annonces"
SILVER_TABLE = "silver.annonces_clean"
FACT_TABLE = "gold.fact_annonces"
AUDIT_TABLE = "audit.load_logs"

ROOM_COLUMNS = ("nb_chambres", "nb_salles_bain", "etage")
NUMERIC_COLUMNS = ("prix", "surface", *ROOM_COLUMNS, "annee_construction")

# The 13 source columns and their types after cleaning.
LISTING_TYPES = {
    "annonce_id": "string",
    "date_publication": "date",
    "titre": "string",
    "ville": "string",
    "quartier": "string",
    "type_bien": "string",
    "transaction": "string",
    "prix": "double",
    "surface": "double",
    "nb_chambres": "int",
    "nb_salles_bain": "int",
    "etage": "int",
    "annee_construction": "int",
}
RAW_COLUMNS = tuple(LISTING_TYPES)

# The 19 columns derived during cleaning.
DERIVED_TYPES = {
    "prix_outlier": "boolean",
    "surface_outlier": "boolean",
    "nb_chambres_outlier": "boolean",
    "nb_salles_bain_outlier": "boolean",
    "etage_outlier": "boolean",
    "logic_anomaly": "boolean",
    "luxury": "boolean",
    "suspicious_price": "boolean",
    "suspicious_surface": "boolean",
    "is_anomaly": "boolean",
    "prix_par_m2": "double",
    "prix_par_m2_broken": "boolean",
    "age_estime": "int",
    "categorie_surface": "string",
    "year": "int",
    "month": "string",
    "quarter": "string",
    "day": "int",
    "categorie_prix": "string",
}
SILVER_COLUMNS = ("row_id", *RAW_COLUMNS, *DERIVED_TYPES)

# Any of these flags marks a listing as an anomaly. An invalid unit price alone does not.
ANOMALY_FLAGS = (
    "prix_outlier",
    "surface_outlier",
    "nb_chambres_outlier",
    "nb_salles_bain_outlier",
    "etage_outlier",
    "logic_anomaly",
    "suspicious_price",
    "suspicious_surface",
)
DETAIL_FLAGS = (*ANOMALY_FLAGS, "prix_par_m2_broken")

# Maps each foreign key of the fact table to the dimension it references.
FACT_KEYS = {
    "date_id": "dim_date",
    "localisation_id": "dim_localisation",
    "bien_id": "dim_bien",
    "transaction_id": "dim_transaction",
    "anomalie_id": "dim_anomalies",
    "prix_category_id": "dim_category",
}
MEASURE_TYPES = {
    "prix": "decimal(15,2)",
    "surface": "decimal(10,2)",
    "prix_par_m2": "decimal(12,2)",
}
FACT_COLUMNS = ("annonce_id", *FACT_KEYS, *MEASURE_TYPES)

# Maximum lengths of the warehouse's string columns, in code points.
TEXT_WIDTHS = {
    "annonce_id": 20,
    "ville": 100,
    "quartier": 200,
    "type_bien": 50,
    "transaction": 20,
    "categorie_prix": 30,
    "categorie_surface": 20,
}

DATE_COLUMNS = ("date_publication", "year", "quarter", "month", "day")
PLACE_COLUMNS = ("ville", "quartier")
PROPERTY_COLUMNS = ("type_bien", "annee_construction", *ROOM_COLUMNS, "age_estime")
CATEGORY_COLUMNS = ("prix_category", "surface_category", "luxury")

EXPORT_COLUMNS = (
    "annonce_id",
    *DATE_COLUMNS,
    *PLACE_COLUMNS,
    "type_bien",
    "transaction",
    "annee_construction",
    *ROOM_COLUMNS,
    "age_estime",
    *CATEGORY_COLUMNS,
    "is_anomaly",
    *MEASURE_TYPES,
)

# Table schemas for a data directory. Its warehouse is a star schema: location names, construction
# years and room counts are denormalized into dim_localisation and dim_bien.
TABLE_TYPES = {
    "annonces_csv": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "stg_annonces": {
        "row_id": "bigint",
        **dict.fromkeys(RAW_COLUMNS, "string"),
        "loaded_at": "timestamp_ntz",
    },
    "annonces_clean": {"row_id": "bigint", **LISTING_TYPES, **DERIVED_TYPES},
    "fact_annonces": {
        "annonce_id": "string",
        **dict.fromkeys(FACT_KEYS, "bigint"),
        **MEASURE_TYPES,
    },
    "dim_date": {
        "date_id": "bigint",
        "date_publication": "date",
        **dict.fromkeys(DATE_COLUMNS[1:], "int"),
    },
    "dim_localisation": {
        "localisation_id": "bigint",
        "ville": "string",
        "quartier": "string",
    },
    "dim_bien": {
        "bien_id": "bigint",
        "type_bien": "string",
        **dict.fromkeys(PROPERTY_COLUMNS[1:], "int"),
    },
    "dim_transaction": {"transaction_id": "bigint", "transaction": "string"},
    "dim_category": {
        "prix_category_id": "bigint",
        "prix_category": "string",
        "surface_category": "string",
        "luxury": "boolean",
    },
    "dim_anomalies": {
        "anomalie_id": "bigint",
        "annonce_id": "string",
        "is_anomaly": "boolean",
        "detail_id": "bigint",
    },
    "subdim_anomalie_detail": {
        "detail_id": "bigint",
        **dict.fromkeys(DETAIL_FLAGS, "boolean"),
    },
    "load_logs": {
        "log_id": "bigint",
        "layer": "string",
        "table_name": "string",
        "rows_loaded": "int",
        "load_status": "string",
        "error_message": "string",
        "logged_at": "timestamp_ntz",
    },
}

_STAR_TYPES = {
    name: data_type
    for table in ("fact_annonces", *FACT_KEYS.values())
    for name, data_type in TABLE_TYPES[table].items()
}
EXPORT_TYPES = {name: _STAR_TYPES[name] for name in EXPORT_COLUMNS}


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
