-- uses: manifests
SELECT library, count(*) AS pins, count(DISTINCT product_id) AS products,
       count(DISTINCT version) AS versions,
       first(version ORDER BY version_pins DESC, version) AS commonest_version,
       min(version) FILTER (number = highest) AS highest_version,
       count(DISTINCT product_id) FILTER (product_highest < highest) AS products_behind
FROM (
    SELECT *, count(*) OVER (PARTITION BY library, version) AS version_pins,
           max(number) OVER (PARTITION BY library) AS highest,
           max(number) OVER (PARTITION BY library, product_id) AS product_highest
    FROM pins)
GROUP BY library
