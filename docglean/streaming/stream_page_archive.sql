-- uses: web
SELECT url, response_id, product_id, fetched_at, size_bytes, sha256
FROM responses
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) = 1
