-- uses: feeds
SELECT feed_id, repo_id, lag(feed_id) OVER polls AS previous_feed_id,
       lag(max(published_at)) OVER polls AS blind_from, min(published_at) AS blind_to,
       (epoch_us(blind_to) - epoch_us(blind_from)) // 86400000000 AS blind_days
FROM items
WHERE published_at IS NOT NULL
GROUP BY feed_id, repo_id, fetched_at
WINDOW polls AS (PARTITION BY repo_id ORDER BY fetched_at, feed_id)
QUALIFY blind_to > blind_from AND NOT list_has_any(list(tag), lag(list(tag)) OVER polls)
