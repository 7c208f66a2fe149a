-- uses: feeds
WITH faults AS (
    SELECT feed_id,
           count(item_pos)::INTEGER AS elements,
           (count(item_pos) - count(tag))::INTEGER AS untagged,
           count(tag) FILTER (published_at IS NULL)::INTEGER AS undated,
           (count(tag) - count(DISTINCT tag))::INTEGER AS repeated_tags,
           count(tag) FILTER (published_at > previous_at)::INTEGER AS out_of_order
    FROM feeds
    LEFT JOIN (
        SELECT *, lag(if(tag IS NULL, NULL, published_at) IGNORE NULLS) OVER (
                   PARTITION BY feed_id ORDER BY item_pos) AS previous_at
        FROM elements) USING (feed_id)
    WHERE verdict = 'good'
    GROUP BY feed_id
)
SELECT feed_id, repo_id, verdict, elements, untagged, undated, repeated_tags, out_of_order
FROM feeds LEFT JOIN faults USING (feed_id)
