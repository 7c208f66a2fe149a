WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT node, doc_id, list_distinct(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]
    ) AS shingles
    FROM texts
), holdings AS (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.node, other.node AS partner
    FROM holdings AS one JOIN holdings AS other ON one.shingle = other.shingle AND one.node != other.node
    GROUP BY one.node, other.node, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT node, doc_id FROM sets
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (node)
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.node = sets.node) AS component_id,
    (SELECT count(*) FROM links WHERE links.node = sets.node) AS n_links
FROM sets
