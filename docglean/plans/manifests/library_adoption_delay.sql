-- uses: manifests, feeds
SELECT product_id, library, version, tag, published_at, first_shipped_at,
       floor((epoch_us(first_shipped_at) - epoch_us(published_at)) / 86400000000)::BIGINT
           AS delay_days
FROM (SELECT product_id, library, version, min(captured_at) AS first_shipped_at
      FROM entries GROUP BY ALL)
JOIN upstreams USING (library)
JOIN dated_releases USING (repo_id)
WHERE tag IN (version, 'v' || version)
QUALIFY row_number() OVER (PARTITION BY product_id, library, version ORDER BY tag != version) = 1
