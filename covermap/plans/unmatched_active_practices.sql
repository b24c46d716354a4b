WITH latest AS (
  SELECT practice_code, supplier_name
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT p.sheet_row, p.partner_org_code AS practice_code, p.pcn_code,
       CASE WHEN l.practice_code IS NULL THEN 'no_line' ELSE 'null_supplier' END AS reason
FROM partner_rows p
LEFT JOIN latest l ON p.partner_org_code = l.practice_code
WHERE p.end_date IS NULL AND (l.practice_code IS NULL OR l.supplier_name IS NULL)
