"""DuckDB reference SQL for the warehouse queries."""

from immolake.plans.duckdb_terms import FLAG_COLUMNS, expand_template, to_decimal_sql

_FACT_KEYS = {
    "date_id": "dim_date",
    "localisation_id": "dim_localisation",
    "bien_id": "dim_bien",
    "transaction_id": "dim_transaction",
    "anomalie_id": "dim_anomalies",
    "prix_category_id": "dim_category",
}
_DECIMAL_PRECISIONS = {"prix": 15, "surface": 10, "prix_par_m2": 12}
_TEXT_WIDTHS = {
    "annonce_id": 20,
    "ville": 100,
    "quartier": 200,
    "type_bien": 50,
    "transaction": 20,
    "categorie_prix": 30,
    "categorie_surface": 20,
}
_LABEL_COLUMNS = (
    "ville, quartier, type_bien, transaction, categorie_prix, categorie_surface"
)
_PROPERTY_COLUMNS = "type_bien, annee_construction, nb_chambres, nb_salles_bain, etage"


def _overflows_decimal_sql(name: str) -> str:
    return f"coalesce(isfinite({name}) AND {to_decimal_sql(name, _DECIMAL_PRECISIONS[name])} IS NULL, false)"


def _conform_sql(clauses: str = "") -> str:
    return f"""(
        SELECT * REPLACE (
            {expand_template("coalesce(#, 'unknown') AS #", _LABEL_COLUMNS)},
            {expand_template("coalesce(#, false) AS #", f"{FLAG_COLUMNS}, luxury, is_anomaly")},
            {", ".join(f"{to_decimal_sql(name, precision)} AS {name}" for name, precision in _DECIMAL_PRECISIONS.items())})
        FROM (FROM annonces_clean {clauses}))"""


def _assign_keys_in_source_order(source: str, **natural_keys: str) -> str:
    """Build SQL that adds surrogate keys in source order; each keyword maps a key to its columns."""
    min_row_ids = [
        f"min(row_id) OVER (PARTITION BY {cols}) AS {key}"
        for key, cols in natural_keys.items()
    ]
    rank_exprs = expand_template(
        "dense_rank() OVER (ORDER BY #) AS #", ",".join(natural_keys)
    )
    return f"(SELECT * REPLACE ({rank_exprs}) FROM (SELECT *, {', '.join(min_row_ids)} FROM {source}))"


_FIRST_PER_ID = "QUALIFY row_id = min(row_id) OVER (PARTITION BY annonce_id)"

LOADED_LISTINGS = _conform_sql(f"""
    WHERE length(annonce_id) <= 20 AND date_publication IS NOT NULL
        AND transaction IN ('vente', 'location') AND coalesce(length(ville), 0) <= 100
        AND coalesce(length(quartier), 0) <= 200 AND coalesce(length(type_bien), 0) <= 50
        AND NOT ({" OR ".join(map(_overflows_decimal_sql, _DECIMAL_PRECISIONS))})
    {_FIRST_PER_ID}""")

GOLD_BUILD = f"""
    SELECT annonce_id, date_publication,
        {expand_template("#(date_publication)::INT AS #", "year, quarter, month, day")},
        ville, quartier, type_bien, transaction, annee_construction, nb_chambres, nb_salles_bain,
        etage, age_estime, categorie_prix AS prix_category, categorie_surface AS surface_category,
        luxury, is_anomaly, prix, surface, prix_par_m2
    FROM {LOADED_LISTINGS}"""

GOLD_BUILD_LUXURY_PRIORITY = f"""
    FROM ({GOLD_BUILD})
    QUALIFY luxury = max(luxury) OVER (PARTITION BY prix_category, surface_category)"""

_CONSTRAINT_RULES = [
    ("not_null", "annonce_id", "count(*) - count(annonce_id)"),
    ("not_null", "date_publication", "count(*) - count(date_publication)"),
    ("unique", "annonce_id", "count(annonce_id) - count(DISTINCT annonce_id)"),
    *(
        ("length", name, f"count(*) FILTER (length({name}) > {max_len})")
        for name, max_len in _TEXT_WIDTHS.items()
    ),
    *(
        ("precision", name, f"count(*) FILTER ({_overflows_decimal_sql(name)})")
        for name in _DECIMAL_PRECISIONS
    ),
]

GOLD_CONSTRAINT_GATE = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, '{name}' AS column_name, {count_sql} AS violations,
        violations = 0 AS passed FROM annonces_clean"""
    for rule, name, count_sql in _CONSTRAINT_RULES
)

LOCATION_DIMENSION = f"""
    SELECT DISTINCT localisation_id, dense_rank() OVER (ORDER BY ville) AS ville_id, ville,
        dense_rank() OVER (ORDER BY quartier) AS quartier_id, quartier
    FROM {_assign_keys_in_source_order(_conform_sql(), localisation_id="ville, quartier")}"""

_PROPERTIES = _assign_keys_in_source_order(
    _conform_sql(),
    bien_id=f"{_PROPERTY_COLUMNS}, age_estime",
    caracteristique_id="nb_chambres, nb_salles_bain, etage",
)

PROPERTY_DIMENSION = f"""
    SELECT DISTINCT bien_id, dense_rank() OVER (ORDER BY type_bien) AS type_id,
        dense_rank() OVER (ORDER BY annee_construction NULLS LAST) AS construction_id,
        caracteristique_id, {_PROPERTY_COLUMNS}, age_estime
    FROM {_PROPERTIES}"""

_DEDUPLICATED_LISTINGS = _conform_sql(f"WHERE annonce_id IS NOT NULL {_FIRST_PER_ID}")

ANOMALY_DIMENSION = f"""
    SELECT anomalie_id, annonce_id, is_anomaly, detail_id, {FLAG_COLUMNS}
    FROM {_assign_keys_in_source_order(_DEDUPLICATED_LISTINGS, anomalie_id="annonce_id", detail_id=FLAG_COLUMNS)}"""

_LISTINGS_WITH_KEYS = _assign_keys_in_source_order(
    _conform_sql(f"""
        WHERE {expand_template("# IS NOT NULL", "annonce_id, date_publication, transaction", " AND ")}
        {_FIRST_PER_ID}"""),
    date_id="date_publication",
    localisation_id="ville, quartier",
    bien_id=f"{_PROPERTY_COLUMNS}, age_estime",
    anomalie_id="annonce_id",
)

FACT_SURROGATE_KEYS = f"""
    SELECT annonce_id, date_id, localisation_id, bien_id,
        dense_rank() OVER (ORDER BY transaction) AS transaction_id, anomalie_id,
        dense_rank() OVER (ORDER BY categorie_prix, categorie_surface, luxury) AS prix_category_id
    FROM {_LISTINGS_WITH_KEYS}"""

CATEGORY_PRIORITY_LOSS = f"""
    SELECT categorie_prix AS prix_category, categorie_surface AS surface_category,
        survivor AS luxury, count(*) AS listings, count(*) FILTER (own = survivor) AS matched,
        count(*) FILTER (own != survivor) AS lost,
        lost / (SELECT count(*) FROM annonces_clean) AS lost_share
    FROM (SELECT categorie_prix, categorie_surface, luxury AS own,
              max(luxury) OVER (PARTITION BY categorie_prix, categorie_surface) AS survivor
          FROM {_conform_sql()})
    GROUP BY 1, 2, 3"""

LOCATION_DIMENSION_UPSERT = f"""
    SELECT *, false AS is_new FROM dim_localisation
    UNION ALL
    SELECT (SELECT coalesce(max(localisation_id), 0) FROM dim_localisation)
        + row_number() OVER (ORDER BY min(row_id)), ville, quartier, true
    FROM {_conform_sql()} ANTI JOIN dim_localisation USING (ville, quartier)
    GROUP BY ville, quartier"""

_LATEST_LISTINGS = _conform_sql(
    "WHERE annonce_id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY annonce_id)"
)


def _lookup_key_sql(key: str, columns: str) -> str:
    join_condition = expand_template("d.# IS NOT DISTINCT FROM s.#", columns, " AND ")
    return (
        f"(SELECT min({key}) FROM {_FACT_KEYS[key]} d WHERE {join_condition}) AS {key}"
    )


FACT_UPSERT = f"""
    WITH incoming AS (
        SELECT *, categorie_prix AS prix_category, categorie_surface AS surface_category
        FROM {_LATEST_LISTINGS})
    SELECT annonce_id, {_lookup_key_sql("date_id", "date_publication")},
        {_lookup_key_sql("localisation_id", "ville, quartier")}, {_lookup_key_sql("bien_id", _PROPERTY_COLUMNS)},
        {_lookup_key_sql("transaction_id", "transaction")}, {_lookup_key_sql("anomalie_id", "annonce_id")},
        {_lookup_key_sql("prix_category_id", "prix_category, surface_category, luxury")},
        prix, surface, prix_par_m2,
        if(annonce_id IN (SELECT annonce_id FROM fact_annonces), 'updated', 'inserted') AS action
    FROM incoming s
    UNION ALL
    SELECT DISTINCT *, 'kept' FROM fact_annonces ANTI JOIN incoming USING (annonce_id)"""

FLAT_EXPORT = f"""
    SELECT f.annonce_id, date_publication, year, quarter, month, day, ville, quartier, type_bien,
        transaction, annee_construction, nb_chambres, nb_salles_bain, etage, age_estime,
        prix_category, surface_category, luxury, is_anomaly, prix, surface, prix_par_m2
    FROM fact_annonces f
    {" ".join(f"JOIN {table} USING ({key})" for key, table in _FACT_KEYS.items())}"""

DATABASE_PUBLISH = "SELECT DISTINCT * FROM fact_annonces"

ORPHAN_FACTS = " UNION ALL ".join(
    f"""SELECT f.annonce_id, '{key}' AS key_column, {key} AS key_value, count(*) AS fact_rows
    FROM fact_annonces f ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL"""
    for key, table in _FACT_KEYS.items()
)

_REQUIRED_COLUMNS = """prix_outlier, surface_outlier, nb_chambres_outlier, etage_outlier, luxury,
    suspicious_price, suspicious_surface, is_anomaly, prix_par_m2, prix_par_m2_broken, age_estime,
    categorie_surface, year, month, quarter, day, categorie_prix"""

_CHECKS = [
    ("volume", f"fact_annonces, {', '.join(_FACT_KEYS.values())}", "count(*) FROM #"),
    ("volume", "ville, quartier", "count(DISTINCT #) FROM dim_localisation"),
    ("volume", "type_bien", "count(DISTINCT #) FROM dim_bien"),
    *(
        ("orphans", key, f"count(#) FROM fact_annonces ANTI JOIN {table} USING (#)")
        for key, table in _FACT_KEYS.items()
    ),
    (
        "columns",
        _REQUIRED_COLUMNS,
        "1 - count(*) FROM (DESCRIBE annonces_clean) WHERE column_name = '#'",
    ),
    (
        "not_positive",
        "prix, surface, prix_par_m2",
        "count(*) FROM annonces_clean WHERE # <= 0",
    ),
    (
        "negative",
        "prix, age_estime, nb_chambres",
        "count(*) FROM annonces_clean WHERE # < 0",
    ),
    (
        "nulls",
        """annonce_id, date_id, localisation_id, bien_id, transaction_id, prix_category_id, prix,
        surface""",
        "count(*) FROM fact_annonces WHERE # IS NULL",
    ),
    (
        "duplicates",
        "annonces_clean, fact_annonces",
        "count(*) - count(DISTINCT annonce_id) FROM #",
    ),
    (
        "duplicates",
        "dim_localisation",
        "count(*) - count(DISTINCT (ville, quartier)) FROM #",
    ),
]

_OBSERVED = " UNION ALL ".join(
    expand_template(f"SELECT '{family}', '#', {count_sql}", subjects, " UNION ALL ")
    for family, subjects, count_sql in _CHECKS
)

WAREHOUSE_VALIDATION = f"""
    SELECT *, if(family = 'volume',
        observed > 0 AND (subject != 'fact_annonces'
            OR observed <= (SELECT count(*) FROM annonces_clean)),
        observed = 0) AS passed
    FROM ({_OBSERVED}) checks(family, subject, observed)"""

VALIDATION_VERDICTS = f"""
    SELECT family, count(*) AS checks, count(*) FILTER (NOT c.passed) AS failures,
        failures = 0 AS passed
    FROM ({WAREHOUSE_VALIDATION}) c GROUP BY family"""

WAREHOUSE_SUMMARY = """
    SELECT (SELECT count(*) FROM annonces_clean) AS silver_rows, count(*) AS gold_rows,
        count(*) FILTER (is_anomaly) AS anomalies,
        100 * anomalies / nullif(gold_rows, 0) AS anomaly_pct,
        (SELECT count(DISTINCT ville) FROM dim_localisation) AS cities,
        (SELECT count(*) FROM dim_date) AS dates,
        min(prix) AS min_prix, round(avg(prix))::BIGINT AS mean_prix, max(prix) AS max_prix
    FROM fact_annonces LEFT JOIN dim_anomalies USING (anomalie_id)"""

SILVER_GOLD_RECONCILIATION = """
    WITH silver AS (
        SELECT annonce_id, count(*) AS n,
            first(if(isfinite(prix), prix, NULL) ORDER BY row_id) AS silver_prix
        FROM annonces_clean WHERE annonce_id IS NOT NULL GROUP BY annonce_id),
    gold AS (SELECT annonce_id, count(*) AS n, prix AS gold_prix FROM fact_annonces GROUP BY ALL)
    SELECT annonce_id,
        CASE WHEN gold.n IS NULL THEN 'missing_in_gold'
            WHEN silver.n IS NULL THEN 'missing_in_silver'
            WHEN (silver_prix IS NULL) != (gold_prix IS NULL) OR abs(silver_prix) > 1e14
                OR abs(try_cast(silver_prix::VARCHAR AS DECIMAL(35, 20)) - gold_prix) > 0.005
                THEN 'price_differs' END AS status,
        coalesce(silver.n, 0) AS silver_rows, coalesce(gold.n, 0) AS gold_rows,
        silver_prix, gold_prix
    FROM silver FULL JOIN gold USING (annonce_id) WHERE status IS NOT NULL"""
