-- Feeds with their verdict, the items of the good ones, and the known releases.
feeds AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
           CASE WHEN status IS NULL THEN 'no_answer'
                WHEN status != 200 THEN 'http_error'
                WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN 'good'
                ELSE 'bad_body' END AS verdict
    FROM release_feeds
),
elements AS (
    SELECT feed_id, repo_id, fetched_at, item_pos,
           element ->> 'tag_name' AS tag,
           element ->> 'body' AS changelog,
           element ->> 'published_at' AS written,
           if(regexp_full_match(
                  written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'),
              make_timestamp(epoch_us(try_cast(written AS TIMESTAMPTZ))), NULL) AS published_at
    FROM (
        SELECT feed_id, repo_id, fetched_at, unnest(listed) AS element,
               generate_subscripts(listed, 1) AS item_pos
        FROM (SELECT *, json_extract(if(verdict = 'good', body, '[]'), '$[*]') AS listed FROM feeds))
),
items AS (
    SELECT * EXCLUDE (written) FROM elements WHERE tag IS NOT NULL
),
known_releases AS (
    SELECT *, regexp_full_match(tag, 'v?\d+(\.\d+)*') AS is_final,
           string_split(regexp_replace(nullif(regexp_extract(tag, '^v?(\d+(\.\d+)*)', 1), ''),
                                       '(\.0+)+$', ''), '.')::HUGEINT[] AS number
    FROM items
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, tag ORDER BY fetched_at DESC, feed_id DESC, item_pos DESC) = 1
),
dated_releases AS (
    SELECT *, row_number() OVER releases AS release_pos,
           epoch_us(published_at) - epoch_us(lag(published_at) OVER releases) AS gap_micros,
           gap_micros // 86400000000 AS gap_days
    FROM known_releases
    WHERE published_at IS NOT NULL
    WINDOW releases AS (PARTITION BY repo_id ORDER BY published_at, tag)
),
current_feeds AS (
    SELECT repos.repo_id, feed_id, verdict
    FROM repos
    LEFT JOIN feeds
        ON url = 'https://api.code.example/repos/' || repo_owner || '/' || repo_name || '/releases'
    QUALIFY row_number() OVER (PARTITION BY repos.repo_id ORDER BY fetched_at DESC, feed_id DESC) = 1
),
upstreams AS (
    SELECT library, min(repo_id) AS repo_id FROM repos GROUP BY library
),
changelog_lines AS (
    SELECT repo_id, tag, line_pos,
           regexp_replace(raw, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')
               AS line,
           regexp_replace(line, '^[^ ]+[\pZ\x09-\x0d\x1c-\x1f\x85]+', '') AS rest,
           if(regexp_matches(line, '^[-*] '), rest, NULL) AS bullet,
           if(regexp_matches(line, '^#{1,6} '), rest, NULL) AS heading
    FROM (
        SELECT repo_id, tag, unnest(string_split(changelog, chr(10))) AS raw,
               generate_subscripts(string_split(changelog, chr(10)), 1) AS line_pos
        FROM known_releases)
)
