-- uses: feeds
SELECT current_feeds.repo_id, tag,
       (row_number() OVER (PARTITION BY current_feeds.repo_id ORDER BY min(item_pos)) - 1)::INTEGER
           AS pos,
       last(published_at ORDER BY item_pos) AS published_at,
       last(changelog ORDER BY item_pos) AS changelog
FROM current_feeds JOIN items USING (feed_id)
GROUP BY current_feeds.repo_id, tag
