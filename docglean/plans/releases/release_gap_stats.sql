-- uses: feeds
SELECT repo_id, count(*) AS releases, avg(gap_days) AS mean_gap_days,
       median(gap_days)::DOUBLE AS median_gap_days, max(gap_days) AS max_gap_days,
       floor((epoch_us(polled_at) - epoch_us(max(published_at))) / 86400000000)::BIGINT
           AS silent_days,
       silent_days > max_gap_days AS overdue
FROM dated_releases
JOIN (SELECT repo_id, max(fetched_at) AS polled_at FROM feeds WHERE verdict = 'good' GROUP BY ALL)
    USING (repo_id)
GROUP BY repo_id, polled_at
HAVING count(*) > 1
