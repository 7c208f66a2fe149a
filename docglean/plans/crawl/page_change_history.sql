-- uses: web
WITH downloads AS (
    SELECT *, sha256 != lag(sha256) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS changed
    FROM responses WHERE status = 200
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY fetched_at, response_id)
               AS version_pos
    FROM downloads
)
SELECT url, version_pos::INTEGER AS version_pos, sha256, min(fetched_at) AS first_seen_at,
       max(fetched_at) AS last_seen_at, count(*) AS responses,
       lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version_pos) AS replaced_at
FROM numbered
GROUP BY url, version_pos, sha256
