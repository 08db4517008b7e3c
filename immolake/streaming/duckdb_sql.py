"""DuckDB reference queries for each streaming job's output after processing the full feed."""

from immolake.plans.duckdb_terms import (
    TYPE_FROM_TITLE,
    RAW_COLUMNS,
    expand_template,
    parse_listings_sql,
)

STANDARDIZED_LISTINGS = f"""
    SELECT row_id, annonce_id, date_publication, ville,
        coalesce(type_bien, {TYPE_FROM_TITLE}) AS type_bien, transaction, prix, surface,
        coalesce(prix < 5000, false) AS suspicious_price,
        coalesce(surface < 15, false) AS suspicious_surface
    FROM {parse_listings_sql()}"""

DISTINCT_LISTINGS = f"SELECT DISTINCT {RAW_COLUMNS} FROM stg_annonces"

LATEST_LISTINGS = f"""
    SELECT annonce_id,
        {expand_template("last(s.# ORDER BY s.loaded_at, s.row_id) AS #", "row_id, loaded_at, titre, prix")},
        first(s.prix ORDER BY s.loaded_at, s.row_id) AS first_prix, count(*) AS rows_seen
    FROM {parse_listings_sql()} s WHERE annonce_id IS NOT NULL GROUP BY annonce_id"""

CITY_MONTH_KPIS = f"""
    SELECT ville, transaction, date_trunc('month', date_publication)::DATE AS month_start,
        count(*) AS listings, avg(prix) AS mean_prix, min(prix) AS min_prix, max(prix) AS max_prix
    FROM {parse_listings_sql()} WHERE date_publication IS NOT NULL AND transaction IN ('vente', 'location')
    GROUP BY ALL"""

PRICE_ALERTS = f"""
    WITH fences AS (
        SELECT transaction, quantile_cont(prix, 0.25) AS q1, quantile_cont(prix, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM annonces_clean WHERE isfinite(prix) AND transaction IN ('vente', 'location')
        GROUP BY transaction)
    SELECT row_id, annonce_id, transaction, prix, low_fence, high_fence
    FROM {parse_listings_sql()} JOIN fences USING (transaction)
    WHERE prix NOT BETWEEN low_fence AND high_fence"""

FEED_QUALITY = f"""
    SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
        {expand_template("count(*) - count(#) AS null_#", "quartier, type_bien, transaction")},
        count(*) - count(date_publication) AS bad_dates, count(*) - count(prix) AS bad_prices,
        avg(loaded_at::DATE - date_publication) AS mean_delay_days
    FROM {parse_listings_sql()} GROUP BY 1"""
