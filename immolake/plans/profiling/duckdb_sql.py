"""DuckDB reference SQL for the profiling queries."""

from immolake.plans.cleaning.duckdb_sql import SILVER_CSV_ROUND_TRIP
from immolake.plans.duckdb_terms import (
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    expand_template,
    parse_number_sql,
    trim_sql,
    parse_listings_sql,
)

RAW_COLUMN_PROFILE = expand_template(
    f"""SELECT '#' AS column_name, count(*) AS row_count, count(*) - count(#) AS nulls,
        (count(*) - count(#)) / nullif(count(*), 0) AS null_share,
        count(*) FILTER ({trim_sql("#")} = '') AS blanks,
        count(DISTINCT #) AS distinct_values, max(length(#))::INT AS max_length
    FROM stg_annonces""",
    RAW_COLUMNS,
    " UNION ALL ",
)

SILVER_COLUMN_PROFILE = f"""
    SELECT column_name, data_type, row_count, non_null, row_count - non_null AS nulls,
        (row_count - non_null) / nullif(row_count, 0) AS null_share
    FROM ({SILVER_CSV_ROUND_TRIP})"""

COLUMN_TYPE_INFERENCE = expand_template(
    rf"""SELECT '#' AS column_name, count(*) - count(#) AS nulls,
        count(try_cast(regexp_extract({trim_sql("#")}, '^[+-]?\d+$') AS BIGINT)) AS integers,
        count({parse_number_sql("#")}) - integers AS decimals,
        count(#) - integers - decimals AS others,
        CASE WHEN others > 0 OR count(#) = 0 THEN 'string' WHEN decimals > 0 THEN 'double'
            ELSE 'bigint' END AS inferred_type
    FROM stg_annonces""",
    RAW_COLUMNS,
    " UNION ALL ",
)

VALUE_FREQUENCIES = expand_template(
    """SELECT '#' AS column_name, # AS value, count(*) AS row_count,
        count(*) / sum(count(*)) OVER () AS share,
        dense_rank() OVER (ORDER BY count(*) DESC)::INT AS frequency_rank
    FROM stg_annonces GROUP BY #""",
    "ville, quartier, type_bien, transaction, nb_chambres, nb_salles_bain",
    " UNION ALL ",
)

REPEATED_LISTING_IDS = f"""
    SELECT annonce_id, count(*) AS row_count, count(DISTINCT row({RAW_COLUMNS})) AS versions,
        row_count - versions AS surplus_copies, versions > 1 AS conflict,
        min(row_id) AS first_row_id, max(row_id) AS last_row_id
    FROM stg_annonces GROUP BY annonce_id HAVING count(*) > 1"""

NUMERIC_SUMMARY = expand_template(
    f"""SELECT '#' AS column_name, count(x) AS value_count, avg(x) AS mean,
        stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
        median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {parse_number_sql("#")} AS x FROM stg_annonces)""",
    NUMERIC_COLUMNS,
    " UNION ALL ",
)

IMPOSSIBLE_VALUES = f"""
    WITH listings AS {parse_listings_sql()}
    SELECT row_id, 'prix_not_positive' AS rule, annonce_id, prix AS value
    FROM listings WHERE prix <= 0
    UNION ALL
    SELECT row_id, 'surface_not_positive', annonce_id, surface FROM listings WHERE surface <= 0
    UNION ALL
    SELECT row_id, 'nb_chambres_negative', annonce_id, nb_chambres
    FROM listings WHERE nb_chambres < 0
    UNION ALL
    SELECT row_id, 'prix_placeholder', annonce_id, prix FROM listings WHERE prix = 120"""

CHEAPEST_LISTINGS = f"""
    SELECT *, count(*) OVER () AS rows_at_minimum
    FROM (FROM (SELECT row_id, annonce_id, ville, transaction, {parse_number_sql("prix")} AS prix
                FROM stg_annonces)
          QUALIFY prix = min(prix) OVER ())"""

FIRST_LISTINGS = (
    f"SELECT row_id, {RAW_COLUMNS} FROM stg_annonces ORDER BY row_id LIMIT 5"
)
