"""DuckDB SQL reference implementations of the corpus jobs, used to verify results in tests."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, place, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare
    FROM lines WHERE bare != ''
), windows AS (
    SELECT doc_id, place AS first_place, lead(place, 2) OVER in_order AS last_place,
        [bare, lead(bare) OVER in_order, lead(bare, 2) OVER in_order] AS content
    FROM filled WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    FROM windows WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_place, last_place + 1)) AS place, true AS cut
    FROM later
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (cut IS NULL), '') END AS text,
    count(cut)::INTEGER AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

IDENTICAL_TEXT_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
