-- uses: feeds
SELECT repo_id, tag, known.published_at, known.changelog,
       min(items.fetched_at) AS first_seen_at, max(items.fetched_at) AS last_seen_at,
       count(DISTINCT items.feed_id) AS feeds_seen
FROM known_releases AS known JOIN items USING (repo_id, tag)
GROUP BY ALL
