-- uses: feeds
SELECT repo_id, arg_min(tag, release_pos) AS first_tag, arg_max(tag, release_pos) AS last_tag,
       min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS releases
FROM (
    SELECT *, count(*) FILTER (gap_micros > 48 * 3600000000) OVER (
               PARTITION BY repo_id ORDER BY release_pos) AS run
    FROM dated_releases)
GROUP BY repo_id, run
HAVING count(*) > 1
