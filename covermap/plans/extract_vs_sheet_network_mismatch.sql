WITH latest AS (
  SELECT practice_code, pcn_code, source_file
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT p.sheet_row, p.partner_org_code AS practice_code, p.pcn_code AS sheet_pcn_code,
       l.pcn_code AS extract_pcn_code, l.source_file
FROM partner_rows p
JOIN latest l ON p.partner_org_code = l.practice_code
WHERE p.end_date IS NULL AND l.pcn_code IS NOT NULL
  AND (p.pcn_code IS NULL OR p.pcn_code <> l.pcn_code)
