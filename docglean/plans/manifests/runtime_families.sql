-- uses: manifests
WITH RECURSIVE sized AS (
    SELECT {product_id: product_id, variant: variant} AS member, library, version,
           count(*) OVER (PARTITION BY product_id, variant) AS size
    FROM pins
),
close_pairs AS MATERIALIZED (
    SELECT a.member, b.member AS relative
    FROM sized AS a JOIN sized AS b USING (library, version)
    GROUP BY a.member, a.size, b.member, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
chains AS (
    SELECT * FROM close_pairs
    UNION
    SELECT chains.member, close_pairs.relative
    FROM chains JOIN close_pairs ON close_pairs.member = chains.relative
)
SELECT member.product_id, member.variant, min(relative).product_id AS family_product_id,
       min(relative).variant AS family_variant, count(*) AS family_size
FROM chains
GROUP BY member
