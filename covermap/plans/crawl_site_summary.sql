WITH p AS (
  SELECT DISTINCT ON (page_id) page_id, url, fetched_at, http_status, html FROM crawled_pages
)
SELECT lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host,
       count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
       count(*) FILTER (WHERE http_status >= 400) AS n_errors,
       coalesce(sum(octet_length(encode(html))), 0)::BIGINT AS html_bytes,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM p
GROUP BY 1
