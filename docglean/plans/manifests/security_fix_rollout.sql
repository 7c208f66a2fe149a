-- uses: manifests, feeds
SELECT library, tag, product_id, track,
       count_if(exposed)::INTEGER AS exposed_variants,
       arg_max(variant, track_pos) FILTER (exposed) AS last_exposed,
       arg_min(variant, track_pos) FILTER (track_pos > last_pos) AS fixed_in,
       bool_or(exposed AND next_variant IS NULL) AS is_open
FROM (
    SELECT library, tag, tracks.*, pins.number < known_releases.number AS exposed,
           max(track_pos) FILTER (exposed) OVER (PARTITION BY library, tag, product_id, track)
               AS last_pos
    FROM pins
    JOIN tracks USING (product_id, variant)
    JOIN upstreams USING (library)
    JOIN known_releases USING (repo_id)
    SEMI JOIN (
        SELECT * FROM changelog_lines
        WHERE starts_with(line, '#') AND contains(translate(line, 'SECURITY', 'security'), 'security')
    ) USING (repo_id, tag)
    WHERE is_final AND pins.number IS NOT NULL)
WHERE last_pos IS NOT NULL
GROUP BY library, tag, product_id, track
