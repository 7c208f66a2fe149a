-- uses: feeds
SELECT repo_id, tag, published_at,
       count(*) FILTER (days_before >= 0 AND days_before < 90) AS last_90_days,
       count(*) FILTER (days_before >= 90 AND days_before < 180) AS previous_90_days,
       last_90_days / nullif(previous_90_days, 0) AS pace_ratio
FROM (
    SELECT repo_id, this.tag, this.published_at,
           (epoch_us(this.published_at) - epoch_us(other.published_at)) / 86400000000 AS days_before
    FROM dated_releases AS this JOIN dated_releases AS other USING (repo_id))
GROUP BY repo_id, tag, published_at
