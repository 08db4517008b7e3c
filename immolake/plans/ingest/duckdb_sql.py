"""DuckDB reference SQL for the ingest queries."""

from immolake.plans.duckdb_terms import RAW_COLUMNS, expand_template

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# Field values that are parsed as null.
_NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

CLASSIFIED_LINES = f"""(
    WITH lines AS (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
            if(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) || ',' AS record
        FROM annonces_csv),
    records AS (
        SELECT *, if(regexp_full_match(record, '({_CSV_FIELD_PATTERN},)+'),
            [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(record, '{_CSV_FIELD_PATTERN},', 1)], NULL) AS fields
        FROM lines),
    headers AS (
        SELECT file_name, fields AS names,
            coalesce(list_has_all([{expand_template("'#'", RAW_COLUMNS)}], fields)
                AND list_unique(fields) = len(fields), false) AS header_ok
        FROM records WHERE is_header)
    SELECT line_id, file_name, line_text, names, header_ok,
        [if(f IN {_NULL_TOKENS}, NULL, f) FOR f IN fields] AS present,
        CASE WHEN is_header THEN if(header_ok, 'header', 'rejected_file')
            WHEN line_text = '' THEN 'empty' WHEN NOT header_ok THEN 'bad_header'
            WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) > len(names) THEN 'surplus_fields' ELSE 'accepted' END AS status
    FROM records JOIN headers USING (file_name))"""

BRONZE_LOAD = f"""
    SELECT line_id AS row_id, {expand_template("present[list_position(names, '#')] AS #", RAW_COLUMNS)}
    FROM {CLASSIFIED_LINES} WHERE status = 'accepted'"""

REJECTED_DELIVERIES = f"""
    SELECT line_id, file_name, status AS reason, line_text
    FROM {CLASSIFIED_LINES} WHERE status NOT IN ('header', 'empty', 'accepted')"""

AUDIT_LAYER_STATUS = """
    SELECT layer, count(*) AS attempts, count(*) FILTER (good) AS successes,
        count(*) FILTER (load_status = 'FAILED') AS failures,
        last(load_status ORDER BY log_id) AS last_status,
        max(log_id) FILTER (good) AS last_success_id,
        last(rows_loaded ORDER BY log_id) FILTER (good) AS last_success_rows,
        last(logged_at ORDER BY log_id) FILTER (good) AS last_success_at
    FROM (SELECT *, load_status = 'SUCCESS' AS good FROM load_logs) GROUP BY layer"""

STALE_GOLD_LOADS = """
    WITH loads AS (FROM load_logs WHERE load_status = 'SUCCESS')
    SELECT g.log_id, g.rows_loaded AS gold_rows, s.log_id AS silver_log_id,
        b.log_id AS bronze_log_id, s.rows_loaded::BIGINT - g.rows_loaded AS rows_lost,
        s.log_id IS NULL OR coalesce(b.log_id > s.log_id, false) AS stale
    FROM (FROM loads WHERE layer = 'gold') g
    ASOF LEFT JOIN (FROM loads WHERE layer = 'silver') s ON g.log_id > s.log_id
    ASOF LEFT JOIN (FROM loads WHERE layer = 'bronze') b ON g.log_id > b.log_id"""
