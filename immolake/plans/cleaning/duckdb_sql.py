"""DuckDB reference SQL for the cleaning queries."""

from immolake.plans.duckdb_terms import (
    DEDUPLICATED_RAW,
    FLAG_COLUMNS,
    TYPE_FROM_TITLE,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    city,
    expand_template,
    normalize_text_sql,
    parse_number_sql,
    is_outlier_sql,
    parse_listings_sql,
)
from immolake.plans.ingest.duckdb_sql import BRONZE_LOAD

_FILLED_DATE = """coalesce(
    last_value(date_publication IGNORE NULLS) OVER (ORDER BY row_id),
    last_value(date_publication IGNORE NULLS) OVER (ORDER BY row_id DESC))"""

_INFERRED_TRANSACTION = """CASE
    WHEN prix <= quantile_cont(if(transaction = 'location', prix, NULL), 0.6::DOUBLE) OVER () / 2
        THEN 'location'
    WHEN prix >= quantile_cont(if(transaction = 'vente', prix, NULL), 0.4::DOUBLE) OVER () * 2
        THEN 'vente' END"""

_TRANSACTION_BY_PRICE_QUANTILE = """CASE
    WHEN prix <= quantile_cont(prix, 0.4::DOUBLE) OVER () THEN 'location'
    WHEN prix >= quantile_cont(prix, 0.6::DOUBLE) OVER () THEN 'vente' END"""

_ANOMALY_FLAGS = f"""
    {is_outlier_sql("prix", "PARTITION BY transaction")} AS prix_outlier,
    {expand_template(f"{is_outlier_sql('#')} AS #_outlier", "surface, nb_chambres, nb_salles_bain, etage")},
    coalesce(nb_salles_bain = 0 AND surface > 30 OR nb_chambres = 0 AND surface > 40, false)
        AS logic_anomaly,
    coalesce(prix > quantile_cont(prix, 0.99::DOUBLE) OVER (), false) AS luxury,
    coalesce(prix < 5000, false) AS suspicious_price,
    coalesce(surface < 15, false) AS suspicious_surface,
    prix_outlier OR surface_outlier OR nb_chambres_outlier OR nb_salles_bain_outlier
        OR etage_outlier OR logic_anomaly OR suspicious_price OR suspicious_surface AS is_anomaly"""

_UNIT_PRICE = """if(isfinite(prix / nullif(surface, 0) * 100),
    round_even(prix / nullif(surface, 0) * 100, 0) / 100, NULL)"""

_FEATURES = f"""
    {_UNIT_PRICE} AS prix_par_m2,
    coalesce(prix_par_m2 < 100, false) AS prix_par_m2_broken,
    if(try_cast(trunc(annee_construction) AS INT) IS NULL, NULL,
        try_cast(greatest(0, 2026 - trunc(annee_construction::DOUBLE)) AS INT)) AS age_estime,
    CASE WHEN surface > 150 THEN 'grand' WHEN surface > 80 THEN 'moyen'
        WHEN surface > 0 THEN 'petit' END AS categorie_surface,
    year(date_publication)::INT AS year, monthname(date_publication) AS month,
    'Q' || quarter(date_publication) AS quarter, day(date_publication)::INT AS day"""

_PRICE_CLASS = """CASE WHEN prix IS NULL OR prix < 0 THEN NULL
    WHEN prix <= quantile_cont(prix, 0.25) OVER () THEN 'economique'
    WHEN prix <= quantile_cont(prix, 0.5) OVER () THEN 'moyen'
    WHEN prix <= quantile_cont(prix, 0.75) OVER () THEN 'haut_standing'
    ELSE 'luxe' END AS categorie_prix"""


def _group_modes_sql(source: str, column: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, {column} AS usual FROM {source} WHERE {column} IS NOT NULL
        GROUP BY {keys}, {column}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {column}) = 1)"""


_IMPUTED_DISTRICT = "coalesce(quartier, usual, if(ville IS NULL, NULL, 'unknown'))"


def _impute_rooms_sql(source: str, half_bathrooms: bool = False) -> str:
    median = "if(ville || type_bien IS NULL, NULL, median(#) OVER (PARTITION BY ville, type_bien))"
    int_template = f"try_cast(trunc(coalesce(#, {median})) AS INT) AS #"
    bathroom_template = (
        f"coalesce(#, {median}) AS #" if half_bathrooms else int_template
    )
    return f"""(
        SELECT * EXCLUDE (usual) REPLACE (
            {expand_template(int_template, "nb_chambres, etage")}, {expand_template(bathroom_template, "nb_salles_bain")},
            try_cast(trunc(coalesce(annee_construction, usual)) AS INT) AS annee_construction)
        FROM {source}
        LEFT JOIN {_group_modes_sql(source, "annee_construction", "ville, type_bien")}
            USING (ville, type_bien))"""


def build_silver_sql(deduplicated_source: str) -> str:
    """Return SQL that builds the silver rows from a deduplicated raw table."""
    return f"""
    WITH distinct_rows AS {parse_listings_sql(deduplicated_source)},
    labelled AS (
        SELECT * EXCLUDE (usual) REPLACE (
            {_FILLED_DATE} AS date_publication,
            {_IMPUTED_DISTRICT} AS quartier,
            coalesce(type_bien, {TYPE_FROM_TITLE}) AS type_bien,
            coalesce(transaction, {_INFERRED_TRANSACTION}) AS transaction)
        FROM distinct_rows LEFT JOIN {_group_modes_sql("distinct_rows", "quartier", "ville")} USING (ville)),
    kept AS (FROM labelled WHERE transaction IN ('vente', 'location'))
    SELECT row_id, {RAW_COLUMNS}, {_ANOMALY_FLAGS}, {_FEATURES}, {_PRICE_CLASS}
    FROM {_impute_rooms_sql("kept")}"""


SILVER_CLEAN = build_silver_sql(DEDUPLICATED_RAW)

_RAW_TEXT_COLUMNS = (
    "annonce_id, date_publication, titre, ville, quartier, type_bien, transaction"
)

EXPLORATORY_CLEAN = f"""
    WITH firsts AS (
        FROM ({BRONZE_LOAD})
        QUALIFY row_id = min(row_id) OVER (
            PARTITION BY {_RAW_TEXT_COLUMNS}, {expand_template(parse_number_sql("#"), NUMERIC_COLUMNS)})),
    ranked AS (SELECT *, {_TRANSACTION_BY_PRICE_QUANTILE} AS label FROM {parse_listings_sql("firsts")}),
    commoner AS (SELECT label FROM ranked GROUP BY label ORDER BY count(label) DESC, label LIMIT 1),
    labelled AS (
        SELECT * EXCLUDE (usual) REPLACE (
            {_FILLED_DATE} AS date_publication,
            {_IMPUTED_DISTRICT} AS quartier,
            coalesce(type_bien, {TYPE_FROM_TITLE}) AS type_bien,
            coalesce(label, (FROM commoner)) AS transaction)
        FROM ranked LEFT JOIN {_group_modes_sql("ranked", "quartier", "ville")} USING (ville)),
    like_silver AS (
        SELECT row_id, {RAW_COLUMNS}, {_ANOMALY_FLAGS}, {_FEATURES}, {_PRICE_CLASS}
        FROM {_impute_rooms_sql("labelled", half_bathrooms=True)}),
    pooled AS (SELECT * REPLACE ({is_outlier_sql("prix")} AS prix_outlier) FROM like_silver)
    SELECT * EXCLUDE (prix_par_m2_broken, day) REPLACE (
        prix_outlier OR surface_outlier OR nb_chambres_outlier OR nb_salles_bain_outlier
            OR logic_anomaly OR suspicious_price OR suspicious_surface AS is_anomaly,
        try_cast(2026 - annee_construction::BIGINT AS INT) AS age_estime,
        if(prix > 0, categorie_prix, NULL) AS categorie_prix)
    FROM pooled"""

DEDUP_RAW_LISTINGS = f"""
    SELECT min(row_id) AS row_id, {RAW_COLUMNS}, count(*) AS copies FROM stg_annonces GROUP BY ALL"""

PARSE_RAW_TYPES = (
    f"SELECT row_id, date_publication, {NUMERIC_COLUMNS} FROM {parse_listings_sql()}"
)

FILL_PUBLICATION_DATES = f"""
    SELECT row_id, found AS date_publication, own IS NULL AND found IS NOT NULL AS filled
    FROM (SELECT row_id, date_publication AS own, {_FILLED_DATE} AS found FROM {parse_listings_sql()})"""

CITY_SPELLING_MAP = f"""
    SELECT *, sum(listings) OVER (PARTITION BY ville)::BIGINT AS city_listings
    FROM (SELECT s.ville AS ville_raw, {city("s.ville")} AS ville, count(*) AS listings
          FROM stg_annonces s GROUP BY s.ville)"""

IMPUTE_DISTRICTS = f"""
    WITH listings AS {parse_listings_sql()}
    SELECT row_id, ville, {_IMPUTED_DISTRICT} AS quartier,
        listings.quartier IS NULL AND ville IS NOT NULL AS imputed
    FROM listings LEFT JOIN {_group_modes_sql("listings", "quartier", "ville")} USING (ville)"""

INFER_PROPERTY_TYPES = f"""
    SELECT row_id, coalesce(s.type_bien, {TYPE_FROM_TITLE}) AS type_bien,
        s.type_bien IS NULL AND {TYPE_FROM_TITLE} IS NOT NULL AS inferred
    FROM {parse_listings_sql()} s"""

IMPUTE_TRANSACTIONS = f"""
    SELECT row_id, prix, coalesce(declared, implied) AS transaction, declared IS NULL AS imputed
    FROM (SELECT row_id, prix, transaction AS declared, {_INFERRED_TRANSACTION} AS implied
          FROM {parse_listings_sql()})
    WHERE coalesce(declared, implied) IN ('vente', 'location')"""

IMPUTE_ROOMS_AND_YEAR = f"""
    WITH listings AS {parse_listings_sql()}
    SELECT row_id, ville, type_bien, nb_chambres, nb_salles_bain, etage, annee_construction
    FROM {_impute_rooms_sql("listings")}"""

RELABEL_TRANSACTIONS_BY_PRICE = f"""
    WITH ranked AS (
        SELECT row_id, prix, transaction AS declared, {_TRANSACTION_BY_PRICE_QUANTILE} AS label
        FROM {parse_listings_sql()}),
    commoner AS (SELECT label FROM ranked GROUP BY label ORDER BY count(label) DESC, label LIMIT 1)
    SELECT row_id, prix, transaction, transaction IS DISTINCT FROM declared AS changed
    FROM (SELECT *, coalesce(label, (FROM commoner)) AS transaction FROM ranked)"""

CLEANING_FUNNEL = f"""
    WITH firsts AS (
        SELECT row_id, CASE WHEN transaction IN ('vente', 'location') THEN 'declared'
            WHEN transaction IS NOT NULL THEN 'invalid'
            ELSE coalesce('imputed_' || {_INFERRED_TRANSACTION}, 'unresolved') END AS fate
        FROM {parse_listings_sql(DEDUPLICATED_RAW)})
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY load_month) AS share
    FROM (SELECT date_trunc('month', loaded_at)::DATE AS load_month,
              coalesce(fate, 'duplicate') AS outcome, count(*) AS row_count
          FROM stg_annonces LEFT JOIN firsts USING (row_id) GROUP BY ALL)"""

ANOMALY_FLAGS = f"""
    SELECT row_id, {_ANOMALY_FLAGS} FROM {parse_listings_sql()} WHERE transaction IN ('vente', 'location')"""

LISTING_FEATURES = f"SELECT row_id, {_FEATURES} FROM {parse_listings_sql()}"

PRICE_CATEGORIES = f"SELECT row_id, prix, {_PRICE_CLASS} FROM {parse_listings_sql()}"

PRICE_QUANTILES = f"""
    SELECT scope, count(prix) AS prices,
        {expand_template("quantile_cont(prix, # / 100) AS p#", "25, 40, 50, 60, 75, 99")}
    FROM (VALUES ('vente'), ('location'), ('all')) scopes(scope)
    LEFT JOIN {parse_listings_sql()} ON scope IN (transaction, 'all')
    GROUP BY scope"""

OUTLIER_FENCE_COMPARISON = f"""
    WITH prices AS (
        SELECT transaction, prix, unnest(['own', 'pooled']) AS basis FROM {parse_listings_sql()}
        WHERE transaction IN ('vente', 'location') AND prix IS NOT NULL),
    fenced AS (
        SELECT *, quantile_cont(prix, 0.25) OVER w AS q1, quantile_cont(prix, 0.75) OVER w AS q3,
            q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM prices WINDOW w AS (PARTITION BY if(basis = 'own', transaction, basis)))
    SELECT transaction, basis, low_fence, high_fence, count(*) AS listings,
        count(*) FILTER (prix NOT BETWEEN low_fence AND high_fence) AS outliers,
        outliers / listings AS outlier_share
    FROM fenced GROUP BY 1, 2, 3, 4"""

ANOMALY_RATE_REPORT = f"""
    SELECT ville, transaction, count(*) AS listings,
        {expand_template("count(*) FILTER (#) AS #", f"{FLAG_COLUMNS}, luxury")},
        count(*) FILTER (is_anomaly) AS anomalies,
        count(*) FILTER (annee_construction > 2026) AS future_builds,
        anomalies / listings AS anomaly_rate, 5 * anomalies > listings AS above_limit
    FROM annonces_clean GROUP BY ville, transaction"""

DEAREST_CITIES_FROM_RAW = f"""
    WITH sales AS (
        SELECT ville, prix, {_UNIT_PRICE} AS unit_price FROM {parse_listings_sql(DEDUPLICATED_RAW)}
        QUALIFY coalesce(transaction, {_INFERRED_TRANSACTION}) = 'vente')
    SELECT ville, count(*) AS listings, count(*) / (SELECT count(*) FROM sales) AS market_share,
        avg(prix) AS mean_prix, avg(unit_price) AS mean_unit_price,
        avg(unit_price) / (SELECT nullif(avg(unit_price), 0) FROM sales) AS dearness,
        dense_rank() OVER (ORDER BY avg(unit_price) DESC NULLS LAST)::INT AS price_rank
    FROM sales GROUP BY ville"""

SILVER_CSV_ROUND_TRIP = expand_template(
    """SELECT '#' AS column_name,
        replace(replace(lower(typeof(any_value(#))), 'varchar', 'string'), 'integer', 'int')
            AS data_type,
        count(*) AS row_count, count(#) AS non_null,
        if(data_type = 'string', coalesce(sum(length(#::VARCHAR)), 0), NULL)::BIGINT AS text_length,
        0::BIGINT AS changed_rows
    FROM annonces_clean""",
    f"""row_id, {RAW_COLUMNS}, {FLAG_COLUMNS}, luxury, is_anomaly, prix_par_m2, age_estime, categorie_surface,
    year, month, quarter, day, categorie_prix""",
    " UNION ALL ",
)

CLEAN_AND_FLAG_EVENTS = f"""
    WITH distinct_events AS (
        SELECT event_id, user_id, {normalize_text_sql("event_type")} AS kind,
            if(isfinite(value), value, NULL) AS amount
        FROM (SELECT DISTINCT * FROM events)),
    with_types AS (
        SELECT *, coalesce(kind, usual, if(user_id IS NULL, NULL, 'unknown')) AS event_type
        FROM distinct_events
        LEFT JOIN {_group_modes_sql("distinct_events", "kind", "user_id")} USING (user_id)),
    filled AS (
        SELECT event_id, user_id, event_type, coalesce(amount,
            if(event_type IS NULL, NULL, median(amount) OVER (PARTITION BY event_type))) AS value
        FROM with_types)
    SELECT *,
        event_type IS NOT NULL AND {is_outlier_sql("value", "PARTITION BY event_type")}
            AS value_outlier,
        coalesce(value > quantile_cont(value, 0.99::DOUBLE) OVER (), false) AS top_value
    FROM filled"""
