WITH g AS (
  SELECT partner_org_code AS practice_code, pcn_code, start_date, end_date, min(sheet_row) AS first_sheet_row
  FROM partner_rows
  GROUP BY partner_org_code, pcn_code, start_date, end_date
),
p AS (
  SELECT *, trim(end_date) AS s FROM g
)
SELECT practice_code, pcn_code, start_date, end_date,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS valid_from,
       coalesce(
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE END,
         CASE WHEN regexp_full_match(s, '\d{2}/\d{2}/\d{4}') THEN try_strptime(s, '%d/%m/%Y')::DATE END,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')::DATE END
       ) AS valid_to,
       end_date IS NULL AS is_current,
       first_sheet_row
FROM p
