SELECT partner_org_code AS practice_code, count(*) AS n_rows, min(sheet_row) AS first_sheet_row
FROM partner_rows
WHERE end_date IS NULL
GROUP BY partner_org_code
HAVING count(*) > 1
