SELECT e.partner_org_code AS practice_code, e.sheet_row AS from_sheet_row, a.sheet_row AS to_sheet_row,
       e.pcn_code AS from_pcn, a.pcn_code AS to_pcn, e.end_date AS ended_on
FROM partner_rows e
JOIN partner_rows a ON e.partner_org_code = a.partner_org_code
WHERE e.end_date IS NOT NULL AND a.end_date IS NULL
  AND e.pcn_code IS NOT NULL AND a.pcn_code IS NOT NULL AND e.pcn_code <> a.pcn_code
