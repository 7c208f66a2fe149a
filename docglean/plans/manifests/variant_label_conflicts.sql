-- uses: manifests
SELECT product_id, variant, library, count(*) AS candidates,
       count(DISTINCT other.runtime) AS runtimes,
       pins.version AS pinned_version,
       list_sort(list(DISTINCT other.version) FILTER (other.version != pins.version))
           AS other_versions
FROM pins JOIN candidates AS other USING (product_id, variant, library)
GROUP BY product_id, variant, library, pins.version
HAVING count(DISTINCT other.version) > 1
