-- Each response once, with the size and digest of its body.
responses AS (
    SELECT DISTINCT response_id, product_id, url, status, fetch_error,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           coalesce(status >= 400, true) AS is_error,
           coalesce(octet_length(content), 0) AS size_bytes,
           sha256(coalesce(content, ''::BLOB)) AS sha256
    FROM page_responses
)
