-- uses: web
WITH streaks AS (
    SELECT * FROM responses
    QUALIFY bool_and(is_error) OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC)
),
failing AS (
    SELECT url, lower(regexp_extract(url, '://([^/?]*)', 1)) AS host,
           last(status ORDER BY fetched_at, response_id) AS last_status,
           last(fetch_error ORDER BY fetched_at, response_id) AS last_error,
           count(*) AS failures, min(fetched_at) AS failing_since
    FROM streaks GROUP BY url
)
SELECT *, row_number() OVER (PARTITION BY host ORDER BY failures, failing_since, url) - 1 AS queue_pos
FROM failing
