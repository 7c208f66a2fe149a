-- uses: manifests
WITH captures AS (
    SELECT max(manifest_id) AS manifest_id, row_number() OVER in_time AS capture_pos,
           lead(captured_at) OVER in_time AS next_at
    FROM manifests
    GROUP BY product_id, runtime, captured_at
    WINDOW in_time AS (PARTITION BY product_id, runtime ORDER BY captured_at)
),
listed AS (
    SELECT product_id, runtime, section, library, captured_at, capture_pos, next_at,
           first(version ORDER BY section_pos, entry_pos) AS version
    FROM entries JOIN captures USING (manifest_id)
    WHERE section != '' AND library != '' AND version != ''
    GROUP BY ALL
)
SELECT product_id, runtime, section, library, min(captured_at) AS valid_from, version,
       last(next_at ORDER BY capture_pos) AS valid_to
FROM (
    SELECT *, capture_pos - row_number() OVER (
               PARTITION BY product_id, runtime, section, library, version ORDER BY capture_pos) AS run
    FROM listed)
GROUP BY product_id, runtime, section, library, version, run
