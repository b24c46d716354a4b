WITH p AS (
  SELECT DISTINCT ON (page_id) page_id, url, fetched_at, http_status FROM crawled_pages
),
latest AS (
  SELECT url, page_id, fetched_at, http_status FROM p
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
latest_ok AS (
  SELECT url, page_id AS latest_ok_page_id FROM p WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
n AS (SELECT url, count(*) AS n_fetches FROM p GROUP BY url)
SELECT l.url, l.page_id, l.fetched_at, l.http_status, o.latest_ok_page_id, n.n_fetches
FROM latest l LEFT JOIN latest_ok o USING (url) JOIN n USING (url)
