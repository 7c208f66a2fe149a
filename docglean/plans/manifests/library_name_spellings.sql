-- uses: manifests
SELECT library, normal_name, products,
       first(library) OVER (PARTITION BY normal_name ORDER BY products DESC, library)
           AS usual_spelling
FROM (
    SELECT library, count(DISTINCT product_id) AS products,
           regexp_replace(
               translate(library, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[-_.]+', '-', 'g') AS normal_name
    FROM entries WHERE library != '' GROUP BY library)
QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
