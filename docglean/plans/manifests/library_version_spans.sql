-- uses: manifests
SELECT product_id, library, arg_min(variant, track_pos) AS first_variant, track, version,
       arg_max(variant, track_pos) AS last_variant, count(*)::INTEGER AS variants,
       bool_or(next_variant IS NULL) AS is_current
FROM (
    SELECT *, track_pos - row_number() OVER (
               PARTITION BY product_id, track, library, version ORDER BY track_pos) AS run
    FROM pins JOIN tracks USING (product_id, variant))
GROUP BY product_id, track, library, version, run
