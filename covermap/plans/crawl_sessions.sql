WITH fetches AS (
  SELECT DISTINCT ON (page_id) page_id, url, fetched_at, http_status,
         lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host
  FROM crawled_pages
),
marked AS (
  SELECT *, coalesce(fetched_at - lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) > INTERVAL 30 MINUTE, true) AS starts
  FROM fetches
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY host ORDER BY fetched_at ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT host, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS n_fetches,
       count(DISTINCT url) AS n_urls, count(*) FILTER (WHERE http_status >= 400) AS n_errors
FROM numbered
GROUP BY host, session
