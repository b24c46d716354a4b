WITH active AS (
  SELECT * FROM partner_rows WHERE end_date IS NULL
),
latest AS (
  SELECT practice_code, supplier_name
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL AND source_file <= 'regmap-2025-06.csv'
  QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
),
counted AS (
  SELECT a.pcn_code, l.supplier_name
  FROM active a
  JOIN latest l ON a.partner_org_code = l.practice_code
  WHERE a.pcn_code IS NOT NULL AND l.supplier_name IS NOT NULL
),
counts AS (
  SELECT pcn_code,
         count(*) FILTER (WHERE supplier_name = 'EMIS') AS "EMIS",
         count(*) FILTER (WHERE supplier_name = 'TPP') AS "TPP",
         count(*) FILTER (WHERE supplier_name = 'Unknown') AS "Unknown"
  FROM counted
  GROUP BY pcn_code
),
parent AS (
  SELECT pcn_code, sub_icb_code
  FROM active
  QUALIFY row_number() OVER (PARTITION BY pcn_code ORDER BY sheet_row) = 1
)
SELECT c.pcn_code, c."EMIS", c."TPP", c."Unknown", p.sub_icb_code
FROM counts c
LEFT JOIN parent p ON c.pcn_code = p.pcn_code
