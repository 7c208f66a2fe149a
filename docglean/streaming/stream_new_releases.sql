-- uses: feeds
SELECT repo_id, tag, feed_id, fetched_at AS seen_at, published_at,
       floor((epoch_us(fetched_at) - epoch_us(published_at)) / 1000000)::BIGINT AS delay_seconds
FROM items
WHERE published_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_id, tag ORDER BY fetched_at, feed_id, item_pos DESC) = 1
