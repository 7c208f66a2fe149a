-- uses: web
SELECT lower(regexp_extract(url, '://([^/?]*)', 1)) AS host, fetched_at::DATE AS fetch_day,
       count(*) AS requests, count(*) FILTER (status = 200) AS succeeded,
       count(*) FILTER (status = 429) AS throttled, count(*) FILTER (is_error) AS errors,
       sum(size_bytes)::BIGINT AS size_bytes, errors / requests AS error_share
FROM responses
GROUP BY host, fetch_day
