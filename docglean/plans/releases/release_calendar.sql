-- uses: feeds
SELECT CASE WHEN repo_owner IS NULL THEN 'all'
            WHEN release_year IS NULL THEN 'owner'
            WHEN release_month IS NULL THEN 'year'
            ELSE 'month' END AS grain,
       repo_owner, release_year, release_month, count(*) AS releases,
       count(DISTINCT repo_id) AS active_repos,
       count(*) FILTER (isodow(published_at) >= 6) AS weekend_releases
FROM (
    SELECT *, year(published_at)::INTEGER AS release_year,
           month(published_at)::INTEGER AS release_month
    FROM dated_releases JOIN repos USING (repo_id))
GROUP BY ROLLUP (repo_owner, release_year, release_month)
HAVING count(*) > 0
