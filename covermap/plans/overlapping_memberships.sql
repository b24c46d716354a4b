WITH read AS (
  SELECT *, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS starts,
         coalesce(
           CASE WHEN regexp_full_match(trim(end_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(end_date), '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(trim(end_date), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(end_date), '%d/%m/%Y') END,
           CASE WHEN regexp_full_match(trim(end_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(end_date), '%Y-%m-%d %H:%M:%S') END
         )::DATE AS ends
  FROM partner_rows
),
periods AS (
  SELECT partner_org_code AS practice_code, pcn_code, starts, ends, min(sheet_row) AS sheet_row
  FROM read
  WHERE starts IS NOT NULL AND (end_date IS NULL OR ends >= starts)
  GROUP BY ALL
)
SELECT a.practice_code, a.sheet_row AS sheet_row_a, b.sheet_row AS sheet_row_b, a.pcn_code AS pcn_a, b.pcn_code AS pcn_b,
       b.starts AS overlap_from,
       CASE WHEN a.ends IS NULL THEN b.ends WHEN b.ends IS NULL THEN a.ends ELSE least(a.ends, b.ends) END AS overlap_to
FROM periods a JOIN periods b USING (practice_code)
WHERE (a.starts, a.sheet_row) < (b.starts, b.sheet_row) AND (a.ends IS NULL OR b.starts <= a.ends)
