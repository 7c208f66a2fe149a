-- uses: manifests
SELECT product_id, library,
       min(version) FILTER (variant = '9.3lts') AS v9_3lts,
       min(version) FILTER (variant = '9.3lts-ml') AS v9_3lts_ml,
       min(version) FILTER (variant = '9.3lts-ml-gpu') AS v9_3lts_ml_gpu,
       min(version) FILTER (variant = '10.0') AS v10_0,
       min(version) FILTER (variant = '10.0-ml') AS v10_0_ml,
       min(version) FILTER (variant = '10.0-ml-gpu') AS v10_0_ml_gpu
FROM pins
WHERE variant IN ('9.3lts', '9.3lts-ml', '9.3lts-ml-gpu', '10.0', '10.0-ml', '10.0-ml-gpu')
GROUP BY product_id, library
