-- uses: feeds
SELECT repo_id, tag, (count(bullet) OVER so_far - 1)::INTEGER AS pos,
       last(heading IGNORE NULLS) OVER so_far AS heading, bullet AS change_text,
       try_cast(regexp_extract(bullet, '\(#(\d{1,9})\)$', 1) AS BIGINT) AS issue
FROM changelog_lines
WINDOW so_far AS (PARTITION BY repo_id, tag ORDER BY line_pos)
QUALIFY bullet IS NOT NULL
