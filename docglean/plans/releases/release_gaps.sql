-- uses: feeds
SELECT repo_id, (row_number() OVER in_feed - 1)::INTEGER AS pos, tag, published_at,
       lag(published_at) OVER in_feed AS previous_at,
       floor((epoch_us(published_at) - epoch_us(previous_at)) / 86400000000)::BIGINT AS gap_days
FROM items
WHERE published_at IS NOT NULL AND feed_id IN (
    SELECT last(feed_id ORDER BY fetched_at, feed_id)
    FROM feeds WHERE verdict = 'good' GROUP BY repo_id)
WINDOW in_feed AS (PARTITION BY feed_id ORDER BY item_pos)
