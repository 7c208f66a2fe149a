WITH addresses AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites (site_verdict, site_host, site_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), unwanted AS (
    SELECT unnest(['ads', 'adserver', 'adult', 'bets', 'betting', 'casino', 'gambling', 'pills',
        'poker', 'porn', 'spam', 'viagra', 'xxx']) AS word
), fits AS (
    SELECT *,
        (SELECT arg_max({rule: site_host || site_path, verdict: site_verdict}, length(site_host || site_path))
         FROM sites
         WHERE ends_with('.' || host, '.' || site_host) AND starts_with(path, site_path)) AS site,
        (SELECT arg_max(word, (length(word), word))
         FROM unwanted
         WHERE list_contains(regexp_extract_all(host || path, '[A-Za-z0-9]+'), word)) AS word
    FROM addresses
)
SELECT
    page_id, host, path,
    site.rule AS rule,
    coalesce(site.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
    if(site.rule IS NULL, word, NULL) AS blocked_word
FROM fits
