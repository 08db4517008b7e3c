"""SQL fragments shared by the DuckDB reference queries used in tests.

The rules are deliberately reimplemented here and share no constants with the Spark code.
"""

RAW_COLUMNS = """annonce_id, date_publication, titre, ville, quartier, type_bien, transaction, prix,
    surface, nb_chambres, nb_salles_bain, etage, annee_construction"""

FLAG_COLUMNS = """prix_outlier, surface_outlier, nb_chambres_outlier, nb_salles_bain_outlier,
    etage_outlier, logic_anomaly, suspicious_price, suspicious_surface, prix_par_m2_broken"""

NUMERIC_COLUMNS = (
    "prix, surface, nb_chambres, nb_salles_bain, etage, annee_construction"
)


def expand_template(template: str, columns: str, separator: str = ", ") -> str:
    """Render the template for each comma-separated column, replacing ``#`` with its name."""
    return separator.join(
        template.replace("#", name.strip()) for name in columns.split(",")
    )


def trim_sql(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def normalize_text_sql(text: str) -> str:
    """Build SQL that trims and lowercases text."""
    return f"lower({trim_sql(text)})"


def parse_number_sql(text: str) -> str:
    """Build SQL that parses text as a finite double, or null if invalid."""
    value = f"try_cast({trim_sql(text)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    well_formed = f"regexp_full_match({trim_sql(text)}, '{pattern}')"
    return f"if({well_formed} AND isfinite({value}), {value}, NULL)"


def parse_date_sql(text: str) -> str:
    """Build SQL that parses text as a calendar date, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    date = f"try_cast(left({trim_sql(text)}, 10) AS DATE)"
    return f"if(regexp_full_match({trim_sql(text)}, '{pattern}') AND year({date}) > 0, {date}, NULL)"


def city(text: str) -> str:
    """Build SQL that standardizes a city name."""
    normalized = f"strip_accents({normalize_text_sql(text)})"
    return f"if(contains({normalized}, 'casa'), 'casablanca', {normalized})"


def to_decimal_sql(value: str, precision: int) -> str:
    """Build SQL that casts a double to decimal via its shortest string, for database rounding."""
    return f"try_cast({value}::VARCHAR AS DECIMAL({precision}, 2))"


def is_outlier_sql(value: str, window: str = "") -> str:
    """Build SQL that checks whether a value is outside the IQR fences of its window."""
    q1, q3 = (
        f"quantile_cont({value}::DOUBLE, {p}) OVER ({window})" for p in (0.25, 0.75)
    )
    iqr_margin = f"1.5 * ({q3} - {q1})"
    return f"coalesce({value} < {q1} - {iqr_margin} OR {value} > {q3} + {iqr_margin}, false)"


_TYPE_KEYWORDS = "villa, appartement, terrain, duplex, bureau"

TYPE_FROM_TITLE = f"""CASE {expand_template("WHEN contains(lower(titre), '#') THEN '#'", _TYPE_KEYWORDS, " ")} END"""


def parse_listings_sql(source: str = "stg_annonces") -> str:
    """Build a subquery that parses raw dates and numbers and standardizes categorical columns."""
    return f"""(
        SELECT * REPLACE (
            {parse_date_sql("date_publication")} AS date_publication,
            {city("ville")} AS ville,
            {expand_template(f"{normalize_text_sql('#')} AS #", "type_bien, transaction")},
            {expand_template(f"{parse_number_sql('#')} AS #", NUMERIC_COLUMNS)})
        FROM {source})"""


DEDUPLICATED_RAW = (
    f"(SELECT min(row_id) AS row_id, {RAW_COLUMNS} FROM stg_annonces GROUP BY ALL)"
)

LISTINGS = """(
    SELECT f.annonce_id, prix, surface, prix_par_m2, date_publication, ville, quartier,
        b.* EXCLUDE (bien_id), transaction, c.* EXCLUDE (prix_category_id), is_anomaly,
        x.* EXCLUDE (detail_id)
    FROM fact_annonces f
    LEFT JOIN dim_date USING (date_id)
    LEFT JOIN dim_localisation USING (localisation_id)
    LEFT JOIN dim_bien b USING (bien_id)
    LEFT JOIN dim_transaction USING (transaction_id)
    LEFT JOIN dim_category c USING (prix_category_id)
    LEFT JOIN dim_anomalies USING (anomalie_id)
    LEFT JOIN subdim_anomalie_detail x USING (detail_id)
    WHERE prix_par_m2 IS NULL OR prix_par_m2 > 0)"""
