-- uses: manifests
WITH sized AS (
    SELECT product_id, variant, library, version,
           count(*) OVER (PARTITION BY product_id, variant) AS size
    FROM pins
)
SELECT a.product_id AS product_id_a, a.variant AS variant_a,
       b.product_id AS product_id_b, b.variant AS variant_b,
       count(*)::INTEGER AS shared_pins, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b USING (library, version)
WHERE (a.product_id, a.variant) < (b.product_id, b.variant)
GROUP BY a.product_id, a.variant, a.size, b.product_id, b.variant, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
