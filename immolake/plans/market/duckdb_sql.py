"""DuckDB reference SQL for the market queries."""

from immolake.plans.duckdb_terms import FLAG_COLUMNS, LISTINGS, expand_template
from immolake.plans.warehouse.duckdb_sql import FLAT_EXPORT, GOLD_BUILD

_DATED_LISTINGS = f"""(
    SELECT *, date_trunc('month', date_publication)::DATE AS month_start
    FROM {LISTINGS} WHERE date_publication IS NOT NULL)"""


def _null_safe_join_condition(columns: str) -> str:
    return expand_template("a.# IS NOT DISTINCT FROM b.#", columns, " AND ")


REPORTING_MODEL_REFRESH = f"""
    SELECT annonce_id, date_publication,
        year(date_publication) || ' T' || quarter(date_publication) AS periode_label,
        ['jan.', 'fév.', 'mar.', 'avr.', 'mai', 'jui.', 'juil.', 'août', 'sept.', 'oct.', 'nov.',
            'déc.'][month(date_publication)] || ' ' || year(date_publication) AS mois_label,
        strftime(date_publication, '%Y%m')::INT AS mois_tri, ville,
        if(quartier = 'unknown', 'Non spécifié', quartier) AS quartier, type_bien,
        annee_construction, nb_chambres, nb_salles_bain, etage, age_estime, transaction,
        prix_category, CASE prix_category WHEN 'economique' THEN 1 WHEN 'moyen' THEN 2
            WHEN 'haut_standing' THEN 3 WHEN 'luxe' THEN 4 ELSE 0 END AS ordre_prix,
        surface_category, luxury, is_anomaly, prix_par_m2_broken,
        is_anomaly IS FALSE AND prix_par_m2_broken IS FALSE AS reliable, prix, surface, prix_par_m2
    FROM {LISTINGS}"""

MARKET_OVERVIEW = f"""
    SELECT count(*) AS listings, avg(prix) AS mean_prix, median(prix::DOUBLE) AS median_prix,
        avg(surface) AS mean_surface, avg(prix_par_m2) AS mean_unit_price,
        count(DISTINCT ville) AS cities, count(*) FILTER (transaction = 'vente') AS sale_listings,
        count(*) FILTER (transaction = 'location') AS rental_listings,
        rental_listings / nullif(listings, 0) AS rental_rate,
        count(*) FILTER (is_anomaly) AS anomalies, anomalies / nullif(listings, 0) AS anomaly_rate
    FROM {LISTINGS}"""

SEGMENT_KPIS = f"""
    WITH a AS (
        SELECT ville, type_bien, transaction, count(*) AS listings, avg(prix) AS mean_prix,
            median(prix::DOUBLE) AS median_prix, avg(surface) AS mean_surface,
            count(*) FILTER (is_anomaly) / count(*) AS anomaly_rate
        FROM {LISTINGS} GROUP BY ALL),
    b AS (
        SELECT ville, type_bien, count(*) FILTER (transaction = 'vente') AS sale_listings,
            count(*) FILTER (transaction = 'location') AS rental_listings
        FROM {LISTINGS} GROUP BY ALL)
    SELECT a.*, sale_listings, rental_listings, rental_listings / listings AS rental_rate
    FROM a JOIN b ON {_null_safe_join_condition("ville, type_bien")}"""

SLICER_TOTALS = f"""
    SELECT grouping(year, ville, type_bien, transaction)::INT AS cleared,
        year, ville, type_bien, transaction, count(*) AS listings, avg(prix) AS mean_prix,
        median(prix::DOUBLE) AS median_prix, avg(prix_par_m2) AS mean_unit_price,
        count(*) FILTER (is_anomaly) AS anomalies
    FROM (SELECT *, year(date_publication)::INT AS year FROM {LISTINGS})
    GROUP BY CUBE (year, ville, type_bien, transaction) HAVING count(*) > 0"""

CITY_PRICE_VS_MARKET = f"""
    SELECT transaction, ville, count(*) AS listings, avg(prix) AS mean_prix,
        avg(prix_par_m2) AS mean_unit_price, avg(prix) - max(market_prix) AS gap_to_market,
        avg(prix_par_m2) / max(market_unit_price) AS dearness
    FROM (SELECT *, avg(prix) OVER w AS market_prix, avg(prix_par_m2) OVER w AS market_unit_price
          FROM {LISTINGS} WINDOW w AS (PARTITION BY transaction))
    GROUP BY transaction, ville"""

RELIABLE_PRICE_MEASURES = f"""
    SELECT ville, transaction, count(*) AS listings, avg(prix) AS mean_prix,
        avg(prix_par_m2) AS mean_unit_price, avg(prix) FILTER (NOT is_anomaly) AS clean_mean_prix,
        count(*) FILTER (reliable) AS reliable_listings,
        avg(prix_par_m2) FILTER (reliable) AS clean_mean_unit_price
    FROM (SELECT *, NOT is_anomaly AND NOT prix_par_m2_broken AS reliable FROM {LISTINGS})
    GROUP BY ALL"""

_CLASS_SHARE = "count(*) FILTER (prix_category = '#') / count(*) AS share_#"

PRICE_CATEGORY_MIX = f"""
    SELECT ville, type_bien, count(*) AS listings,
        {expand_template(_CLASS_SHARE, "economique, moyen, haut_standing, luxe")},
        count(*) FILTER (luxury) AS luxury_listings
    FROM {LISTINGS} GROUP BY ALL"""

PROPERTY_TYPE_PRICES = f"""
    SELECT ville, type_bien, count(*) AS listings, avg(surface) AS mean_surface,
        count(*) FILTER (transaction = 'vente') AS sale_listings,
        avg(prix) FILTER (transaction = 'vente') AS mean_sale_prix,
        count(*) FILTER (transaction = 'location') AS rental_listings,
        avg(prix) FILTER (transaction = 'location') AS mean_rent
    FROM {LISTINGS} GROUP BY ALL"""

SLICED_CITY_CARD = f"""
    SELECT quarter(date_publication)::INT AS quarter,
        count(*) FILTER (here AND sale AND year = 2024) AS listings,
        avg(prix) FILTER (here AND sale AND year = 2024) AS mean_prix,
        listings / count(*) FILTER (sale AND year = 2024) AS market_share,
        mean_prix - avg(prix) FILTER (sale AND year = 2024) AS gap_to_market,
        avg(prix) FILTER (here AND transaction = 'location' AND year = 2024) AS mean_rent,
        count(*) FILTER (here AND sale AND year = 2023) AS listings_year_before
    FROM (SELECT *, ville = 'casablanca' AS here, transaction = 'vente' AS sale,
              year(date_publication) AS year
          FROM {LISTINGS} WHERE type_bien = 'appartement')
    GROUP BY 1 HAVING listings > 0"""

ANOMALY_BREAKDOWN = f"""
    SELECT {FLAG_COLUMNS}, count(*) AS listings, count(*) FILTER (is_anomaly) AS anomalies,
        count(*) / sum(count(*)) OVER () AS share, avg(prix) AS mean_prix
    FROM {LISTINGS} GROUP BY {FLAG_COLUMNS}"""

CITY_RANKINGS = f"""
    SELECT transaction, ville, count(*) AS listings, avg(prix) AS mean_prix,
        count(DISTINCT quartier) AS districts,
        count(*) / sum(count(*)) OVER (PARTITION BY transaction) AS market_share,
        dense_rank() OVER (PARTITION BY transaction ORDER BY avg(prix) DESC NULLS LAST)::INT
            AS price_rank,
        dense_rank() OVER (PARTITION BY transaction ORDER BY count(*) DESC)::INT AS volume_rank
    FROM {LISTINGS} GROUP BY transaction, ville"""

DISTRICT_PRICES = f"""
    SELECT transaction, ville, quartier, count(*) AS listings, avg(prix) AS mean_prix,
        avg(prix_par_m2) AS mean_unit_price, max(pooled) AS name_mean_prix
    FROM (SELECT *, avg(prix) OVER (PARTITION BY transaction, quartier) AS pooled FROM {LISTINGS})
    GROUP BY ALL"""

TOP_CITY_AND_DISTRICT = f"""
    WITH scored AS (
        SELECT *, count(ville) OVER (PARTITION BY year, transaction, ville) AS volume,
            if(quartier IS NULL, NULL, avg(prix) OVER (PARTITION BY year, transaction, quartier))
                AS price
        FROM (SELECT *, year(date_publication)::INT AS year FROM {LISTINGS}))
    SELECT year, transaction, first(ville ORDER BY volume DESC, ville) AS top_ville,
        nullif(max(volume), 0) AS top_ville_listings,
        first(quartier ORDER BY price DESC, quartier) FILTER (price IS NOT NULL) AS top_quartier,
        max(price) AS top_quartier_prix
    FROM scored GROUP BY ALL"""

MONTHLY_GROWTH = f"""
    WITH months AS (SELECT ville, month_start, count(*) AS listings FROM {_DATED_LISTINGS} GROUP BY ALL)
    SELECT a.*, coalesce(b.listings, 0) AS previous_listings,
        (a.listings - b.listings) / b.listings AS growth
    FROM months a
    LEFT JOIN months b ON {_null_safe_join_condition("ville")} AND b.month_start = a.month_start - INTERVAL 1 MONTH"""

_PERIOD_TO_DATE_WINDOW = """#ly AS (
    PARTITION BY ville, transaction, date_trunc('#', date_publication) ORDER BY date_publication)"""

PERIOD_TO_DATE = f"""
    SELECT DISTINCT ville, transaction, date_publication,
        count(*) OVER (PARTITION BY ville, transaction, date_publication) AS listings,
        count(*) OVER monthly AS listings_mtd, count(*) OVER quarterly AS listings_qtd,
        count(*) OVER yearly AS listings_ytd, avg(prix) OVER yearly AS mean_prix_ytd
    FROM {_DATED_LISTINGS} WINDOW {expand_template(_PERIOD_TO_DATE_WINDOW, "month, quarter, year")}"""

_CHANGES = """(a.listings - b.listings) / b.listings AS volume_change,
    (a.mean_prix - b.mean_prix) / nullif(b.mean_prix, 0) AS price_change"""

YEAR_OVER_YEAR = f"""
    WITH months AS (
        SELECT ville, transaction, month_start, count(*) AS listings, avg(prix) AS mean_prix
        FROM {_DATED_LISTINGS} GROUP BY ALL)
    SELECT a.*, coalesce(b.listings, 0) AS listings_year_before,
        b.mean_prix AS mean_prix_year_before, a.listings - listings_year_before AS listings_delta,
        {_CHANGES}
    FROM months a LEFT JOIN months b
        ON {_null_safe_join_condition("ville, transaction")} AND b.month_start = a.month_start - INTERVAL 1 YEAR"""

DAILY_YEAR_OVER_YEAR = f"""
    WITH days AS (
        SELECT transaction, date_publication,
            (date_publication - INTERVAL 1 YEAR)::DATE AS compared_date,
            count(*) AS listings, avg(prix) AS mean_prix
        FROM {_DATED_LISTINGS} GROUP BY ALL)
    SELECT a.*, coalesce(b.listings, 0) AS listings_year_before, {_CHANGES}
    FROM days a LEFT JOIN days b
        ON {_null_safe_join_condition("transaction")} AND b.date_publication = a.compared_date"""

MOVING_AVERAGE_PRICE = f"""
    WITH anchors AS (
        SELECT date_trunc('month', date_publication)::DATE AS month_start,
            max(date_publication) AS anchor_date,
            if(anchor_date = last_day(anchor_date), last_day(anchor_date - INTERVAL 3 MONTH),
                (anchor_date - INTERVAL 3 MONTH)::DATE) AS opening
        FROM dim_date GROUP BY 1),
    days AS (
        SELECT ville, transaction, month_start, date_publication, avg(prix) AS price
        FROM {_DATED_LISTINGS} GROUP BY ALL)
    SELECT a.*, anchor_date, count(price) AS priced_days, avg(price) AS moving_mean_prix
    FROM (SELECT DISTINCT ville, transaction, month_start FROM days) a
    JOIN anchors USING (month_start)
    LEFT JOIN days b ON {_null_safe_join_condition("ville, transaction")}
        AND b.date_publication > opening AND b.date_publication <= anchor_date
    GROUP BY ALL"""

SEASONAL_PROFILE = f"""
    SELECT type_bien, month(month_start)::INT AS month, sum(n)::BIGINT AS listings,
        count(*) AS years, avg(n) AS mean_listings, avg(n) / max(usual) AS seasonal_index
    FROM (SELECT type_bien, month_start, count(*) AS n,
              avg(count(*)) OVER (PARTITION BY type_bien) AS usual
          FROM {_DATED_LISTINGS} GROUP BY type_bien, month_start)
    GROUP BY 1, 2"""

FLAT_FILE_REPORT = f"""
    SELECT refresh, ville, transaction, count(*) AS listings, avg(prix) AS mean_prix,
        median(prix::DOUBLE) AS median_prix, avg(surface) AS mean_surface,
        avg(prix_par_m2) AS mean_unit_price, avg(is_anomaly::INT) AS anomaly_rate
    FROM (SELECT 1 AS refresh, * FROM ({FLAT_EXPORT}) UNION ALL SELECT 2, * FROM ({GOLD_BUILD}))
    WHERE prix_par_m2 IS NULL OR prix_par_m2 > 0 GROUP BY ALL"""
