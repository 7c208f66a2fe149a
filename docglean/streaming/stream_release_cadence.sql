-- uses: feeds
SELECT repo_id, count(tag) AS releases, coalesce(avg(gap_days), 0) AS avg_gap_days,
       arg_max(tag, release_pos) AS latest_tag, max(published_at) AS latest_at
FROM (SELECT DISTINCT repo_id FROM feeds WHERE verdict = 'good')
LEFT JOIN dated_releases USING (repo_id)
GROUP BY repo_id
