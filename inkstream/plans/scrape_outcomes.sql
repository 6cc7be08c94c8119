-- How scraping ended for each URL's latest fetch, counted per host (body status read with regular expressions).
WITH p AS (SELECT DISTINCT * FROM fetched_pages),
l AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM p),
f AS (SELECT url, status, html FROM l WHERE rn = 1),
a AS (SELECT *, regexp_extract(html, '(?is)<article\b[^>]*>(.*)', 1) AS after_open,
             regexp_matches(html, '(?i)<article\b') AS has_article FROM f),
b AS (SELECT *, regexp_replace(regexp_replace(CASE WHEN regexp_matches(after_open, '(?i)</article\s*>')
                                                    THEN regexp_extract(after_open, '(?is)^(.*?)</article\s*>', 1) ELSE after_open END,
                                               '(?s)<!--.*?-->', '', 'g'),
                              '(?is)<script\b.*?</script\s*>', '', 'g') AS inner_html FROM a),
o AS (SELECT url,
             CASE WHEN status IS NULL THEN 'transport_error'
                  WHEN status <> 200 OR html IS NULL THEN 'http_error'
                  WHEN NOT has_article THEN 'no_article'
                  WHEN NOT regexp_matches(inner_html, '(?i)<p\b') THEN 'no_paragraphs'
                  ELSE 'ok' END AS outcome FROM b)
SELECT CASE WHEN contains(url, '://') THEN regexp_replace(lower(regexp_extract(url, '://([^/:]*)', 1)), '^www\.', '') END AS host,
       outcome, count(DISTINCT url) AS urls
FROM o GROUP BY 1, 2
