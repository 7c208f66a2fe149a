-- uses: manifests
WITH moves AS (
    SELECT origin.product_id, origin.variant, later.variant AS target, later.track_pos,
           bool_and(coalesce(has.version = needs.version OR has.number >= needs.number, false))
               AS is_safe
    FROM tracks AS origin
    JOIN tracks AS later
        ON later.product_id = origin.product_id AND later.track = origin.track
        AND later.track_pos > origin.track_pos
    JOIN pins AS needs ON needs.product_id = origin.product_id AND needs.variant = origin.variant
    LEFT JOIN pins AS has
        ON has.product_id = later.product_id AND has.variant = later.variant
        AND has.library = needs.library
    GROUP BY ALL
)
SELECT product_id, variant, count(target)::INTEGER AS later_variants,
       count(target) FILTER (is_safe)::INTEGER AS safe_variants,
       arg_max(target, moves.track_pos) FILTER (is_safe) AS target_variant
FROM tracks LEFT JOIN moves USING (product_id, variant)
GROUP BY product_id, variant
