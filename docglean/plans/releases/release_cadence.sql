-- uses: feeds
WITH item_gaps AS (
    SELECT feed_id,
           floor((epoch_us(published_at) - epoch_us(lag(published_at) OVER in_feed)) / 86400000000)
               AS days
    FROM items
    WHERE published_at IS NOT NULL
    WINDOW in_feed AS (PARTITION BY feed_id ORDER BY item_pos)
)
SELECT repo_id,
       CASE WHEN verdict IS NULL THEN 'not_polled'
            WHEN verdict IN ('no_answer', 'http_error') THEN 'request_failed'
            WHEN verdict = 'bad_body' THEN 'bad_body'
            ELSE 'ok' END AS outcome,
       if(verdict = 'good', count(days), NULL)::INTEGER AS gaps,
       if(verdict = 'good', coalesce(avg(days), 0), NULL) AS avg_gap_days
FROM current_feeds LEFT JOIN item_gaps USING (feed_id)
GROUP BY repo_id, verdict
