-- uses: web
WITH marked AS (
    SELECT *, fetched_at >= lag(fetched_at) OVER (
               PARTITION BY product_id ORDER BY fetched_at) + INTERVAL 30 MINUTE AS after_pause
    FROM responses
)
SELECT product_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS requests,
       count(*) FILTER (is_error) AS errors, sum(size_bytes)::BIGINT AS size_bytes
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY product_id ORDER BY fetched_at) AS run
    FROM marked)
GROUP BY product_id, run
