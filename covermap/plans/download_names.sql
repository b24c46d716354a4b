WITH files AS (
  SELECT DISTINCT ON (page_id) page_id, url, content_disposition
  FROM crawled_pages
  WHERE html IS NULL
)
SELECT page_id, url,
       CASE WHEN coalesce(contains(content_disposition, 'filename='), false)
            THEN regexp_replace(string_split(content_disposition, 'filename=')[-1], '^"+|"+$', '', 'g')
            ELSE string_split(url, '/')[-1] END AS file_name,
       CASE WHEN coalesce(contains(content_disposition, 'filename='), false) THEN 'header' ELSE 'url' END AS source
FROM files
