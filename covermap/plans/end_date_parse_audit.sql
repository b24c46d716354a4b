WITH t AS (
  SELECT sheet_row, partner_org_code AS practice_code, end_date, trim(end_date) AS s
  FROM partner_rows
  WHERE end_date IS NOT NULL
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE END AS iso,
    CASE WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4}') THEN try_strptime(s, '%d/%m/%Y')::DATE END AS dmy,
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')::DATE END AS iso_time
  FROM t
)
SELECT sheet_row, practice_code, end_date,
       coalesce(iso, dmy, iso_time) AS parsed,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN dmy IS NOT NULL THEN 'dmy' WHEN iso_time IS NOT NULL THEN 'iso_time' END AS format,
       coalesce(iso, dmy, iso_time) > DATE '2027-01-10' AS is_future
FROM p
