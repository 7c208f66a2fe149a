-- uses: manifests
SELECT library, version, count(*) AS entries
FROM entries
WHERE library != '' AND version != ''
GROUP BY library, version
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
