WITH latest AS (
  SELECT practice_code, supplier_name
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
),
counted AS (
  SELECT p.pcn_code, l.supplier_name
  FROM partner_rows p
  JOIN latest l ON p.partner_org_code = l.practice_code
  WHERE p.end_date IS NULL AND p.pcn_code IS NOT NULL AND l.supplier_name IS NOT NULL
)
SELECT pcn_code,
       count(*) FILTER (WHERE supplier_name = 'EMIS') AS "EMIS",
       count(*) FILTER (WHERE supplier_name = 'TPP') AS "TPP",
       count(*) FILTER (WHERE supplier_name = 'Unknown') AS "Unknown",
       count(*) FILTER (WHERE supplier_name = 'Medisys') AS "Medisys"
FROM counted
GROUP BY pcn_code
