-- uses: manifests, feeds
SELECT product_id, variant, library, version, upstreams.repo_id, count(tag) AS releases_behind,
       first(tag ORDER BY newer.number DESC, tag) AS newest_tag,
       (epoch_us(captured_at) - epoch_us(min(published_at))) // 86400000000 AS days_behind
FROM pins
JOIN upstreams USING (library)
LEFT JOIN (SELECT * FROM dated_releases WHERE is_final) AS newer
    ON newer.repo_id = upstreams.repo_id AND newer.number > pins.number
    AND published_at <= captured_at
WHERE pins.number IS NOT NULL
GROUP BY product_id, variant, library, version, upstreams.repo_id, captured_at
