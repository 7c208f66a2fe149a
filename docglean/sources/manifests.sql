-- Entries, candidates, pins and tracks of the runtime manifests.
manifests AS (
    SELECT DISTINCT ON (manifest_id) * REPLACE (make_timestamp(epoch_us(captured_at)) AS captured_at)
    FROM runtime_manifests
),
entries AS (
    SELECT manifest_id, product_id, runtime, captured_at, section_pos, entry_pos, section,
           entry.library, entry.version,
           regexp_extract(runtime, '\d{1,2}\.\d{1,2}(lts)?(-ml)?') AS base_version,
           coalesce(contains(section, 'gpu'), false) AS is_gpu,
           base_version || if(is_gpu, '-gpu', '') AS variant
    FROM (
        SELECT *, listed.section, unnest(listed.libraries) AS entry,
               (generate_subscripts(listed.libraries, 1) - 1)::INTEGER AS entry_pos
        FROM (
            SELECT * EXCLUDE (sections), unnest(sections) AS listed,
                   (generate_subscripts(sections, 1) - 1)::INTEGER AS section_pos
            FROM manifests))
    WHERE entry IS NOT NULL
),
latest_entries AS (
    SELECT * FROM entries
    WHERE manifest_id IN (
        SELECT last(manifest_id ORDER BY captured_at, manifest_id)
        FROM manifests GROUP BY product_id, runtime)
),
candidates AS (
    SELECT * FROM latest_entries WHERE base_version != '' AND library != '' AND version != ''
),
pins AS (
    SELECT *,
           string_split(regexp_replace(nullif(regexp_extract(version, '^v?(\d+(\.\d+)*)', 1), ''),
                                       '(\.0+)+$', ''), '.')::HUGEINT[] AS number
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY product_id, variant, library ORDER BY runtime, section_pos, entry_pos) = 1
),
tracks AS (
    SELECT *, row_number() OVER upgrades AS track_pos, lead(variant) OVER upgrades AS next_variant
    FROM (
        SELECT DISTINCT product_id, variant,
               coalesce(nullif(regexp_extract(variant, '(ml-gpu|ml|gpu)$'), ''), 'plain') AS track
        FROM pins)
    WINDOW upgrades AS (
        PARTITION BY product_id, track
        ORDER BY string_split(regexp_extract(variant, '\d+\.\d+'), '.')::INTEGER[], variant)
)
