-- uses: manifests
SELECT product_id, base_version, library,
       min(version) FILTER (NOT is_gpu) AS cpu_version,
       min(version) FILTER (is_gpu) AS gpu_version,
       CASE WHEN gpu_version IS NULL THEN 'cpu_only'
            WHEN cpu_version IS NULL THEN 'gpu_only'
            ELSE 'version' END AS difference
FROM pins
WHERE (product_id, base_version) IN (
    SELECT product_id, base_version FROM pins GROUP BY ALL HAVING count(DISTINCT variant) = 2)
GROUP BY product_id, base_version, library
HAVING cpu_version IS DISTINCT FROM gpu_version
