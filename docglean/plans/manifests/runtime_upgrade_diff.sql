-- uses: manifests
WITH steps AS (
    SELECT product_id, variant AS from_variant, next_variant AS to_variant
    FROM tracks WHERE next_variant IS NOT NULL
),
earlier AS (SELECT * FROM steps JOIN pins USING (product_id) WHERE variant = from_variant),
later AS (SELECT * FROM steps JOIN pins USING (product_id) WHERE variant = to_variant)
SELECT product_id, to_variant, library, from_variant,
       earlier.version AS old_version, later.version AS new_version,
       CASE WHEN old_version IS NULL THEN 'added'
            WHEN new_version IS NULL THEN 'removed'
            WHEN later.number > earlier.number THEN 'upgraded'
            WHEN later.number < earlier.number THEN 'downgraded'
            ELSE 'changed' END AS change_kind
FROM earlier FULL JOIN later USING (product_id, from_variant, to_variant, library)
WHERE earlier.version IS DISTINCT FROM later.version
