-- uses: manifests
SELECT product_id,
       (row_number() OVER (
            PARTITION BY product_id ORDER BY variant, library NULLS FIRST, version NULLS FIRST
        ) - 1)::INTEGER AS pos,
       variant, base_version, library, version
FROM latest_entries
QUALIFY pos < 3
