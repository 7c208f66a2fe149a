-- uses: web
SELECT failure.response_id, failure.url, failure.fetched_at AS failed_at,
       success.response_id AS recovery_id, success.fetched_at AS recovered_at
FROM responses AS failure
LEFT JOIN responses AS success
    ON success.url = failure.url AND success.status = 200
    AND success.fetched_at > failure.fetched_at
    AND success.fetched_at <= failure.fetched_at + INTERVAL 24 HOUR
WHERE failure.is_error
QUALIFY row_number() OVER (
    PARTITION BY failure.response_id ORDER BY success.fetched_at, success.response_id) = 1
