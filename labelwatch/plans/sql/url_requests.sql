WITH t AS (SELECT line_no, regexp_replace(url, '^\s+|\s+$', '', 'g') AS url FROM image_urls),
n AS (SELECT *, regexp_matches(url, '^(?i)https?://[^/?#]+') OR regexp_matches(url, '^(?i)file://.+') AS ok FROM t WHERE url <> '')
SELECT line_no, url, CASE WHEN ok THEN row_number() OVER (PARTITION BY ok ORDER BY line_no) END AS request_id,
       CASE WHEN NOT ok THEN 'bad_request' END AS error
FROM n
