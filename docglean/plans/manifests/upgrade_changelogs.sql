-- uses: manifests, feeds
SELECT earlier.product_id, later.variant AS to_variant, earlier.library, tag,
       earlier.variant AS from_variant, published_at, changelog
FROM pins AS earlier
JOIN tracks USING (product_id, variant)
JOIN upstreams USING (library)
JOIN known_releases USING (repo_id)
JOIN pins AS later
    ON later.product_id = earlier.product_id AND later.variant = next_variant
    AND later.library = earlier.library
WHERE is_final AND known_releases.number > earlier.number AND known_releases.number <= later.number
