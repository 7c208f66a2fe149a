-- uses: feeds
WITH polls AS (
    SELECT feed_id, repo_id,
           lag(feed_id) OVER (PARTITION BY repo_id ORDER BY fetched_at, feed_id) AS previous_feed_id
    FROM feeds
    WHERE verdict = 'good'
    QUALIFY previous_feed_id IS NOT NULL
),
tags AS (
    SELECT feed_id AS listed_in, tag, published_at, changelog
    FROM items
    QUALIFY item_pos = max(item_pos) OVER (PARTITION BY feed_id, tag)
),
oldest AS (SELECT listed_in AS feed_id, min(published_at) AS oldest_at FROM tags GROUP BY ALL),
earlier AS (SELECT * FROM polls JOIN tags ON listed_in = previous_feed_id),
later AS (SELECT * FROM polls JOIN tags ON listed_in = feed_id)
SELECT feed_id, tag, repo_id, previous_feed_id,
       CASE WHEN earlier.listed_in IS NULL THEN 'added'
            WHEN later.listed_in IS NULL THEN if(oldest_at < earlier.published_at, 'withdrawn', NULL)
            WHEN earlier.published_at IS DISTINCT FROM later.published_at THEN 'redated'
            WHEN earlier.changelog IS DISTINCT FROM later.changelog THEN 'edited' END AS change_kind
FROM earlier
FULL JOIN later USING (feed_id, repo_id, previous_feed_id, tag)
LEFT JOIN oldest USING (feed_id)
WHERE change_kind IS NOT NULL
