-- The lines of the usage reports, typed, with the problem of each line that is not valid.
report_lines AS (
    SELECT report_id, account_id, product_id, usage_month, line_pos,
           string_split(line, chr(9)) AS fields,
           fields[1] AS function_name,
           try_cast(regexp_extract(replace(fields[2], ',', ''), '^\d{1,12}$') AS BIGINT) AS runs,
           try_cast(regexp_extract(replace(fields[3], ',', ''), '^\d{1,12}(\.\d{1,6})?$')
                    AS DECIMAL(18, 6)) AS credits,
           CASE WHEN len(fields) < 3 THEN 'short_line'
                WHEN function_name = '' THEN 'no_name'
                WHEN runs IS NULL THEN 'bad_runs'
                WHEN credits IS NULL THEN 'bad_credits' END AS problem
    FROM (
        SELECT * EXCLUDE (pieces, report_text), unnest(pieces) AS line,
               (generate_subscripts(pieces, 1) - 1)::INTEGER AS line_pos
        FROM (
            SELECT DISTINCT *, regexp_split_to_array(report_text, '\r?\n') AS pieces
            FROM usage_reports))
    WHERE line_pos > 0 AND regexp_matches(line, '[^\pZ\x09-\x0d\x1c-\x1f\x85]')
)
