WITH active AS (
  SELECT * FROM partner_rows WHERE end_date IS NULL
),
latest AS (
  SELECT practice_code, supplier_name
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
),
counts AS (
  SELECT a.pcn_code,
         count(*) FILTER (WHERE l.supplier_name = 'EMIS') AS "EMIS",
         count(*) FILTER (WHERE l.supplier_name = 'TPP') AS "TPP",
         count(*) FILTER (WHERE l.supplier_name = 'Unknown') AS "Unknown"
  FROM active a
  JOIN latest l ON a.partner_org_code = l.practice_code
  WHERE a.pcn_code IS NOT NULL AND l.supplier_name IS NOT NULL
  GROUP BY a.pcn_code
),
parent AS (
  SELECT pcn_code, sub_icb_code
  FROM active
  QUALIFY row_number() OVER (PARTITION BY pcn_code ORDER BY sheet_row) = 1
),
coverage AS (
  SELECT c.pcn_code, c."EMIS", c."TPP", c."Unknown", p.sub_icb_code
  FROM counts c
  LEFT JOIN parent p ON c.pcn_code = p.pcn_code
)

SELECT level, sub_icb_code, n_networks, "EMIS", "TPP", "Unknown",
       CASE WHEN "EMIS" + "TPP" > 0 THEN "EMIS" / ("EMIS" + "TPP") END AS emis_share
FROM (
  SELECT 'parent' AS level, sub_icb_code, count(*) AS n_networks,
         sum("EMIS") AS "EMIS", sum("TPP") AS "TPP", sum("Unknown") AS "Unknown"
  FROM coverage GROUP BY sub_icb_code
  UNION ALL
  SELECT 'all', NULL, count(*), sum("EMIS"), sum("TPP"), sum("Unknown") FROM coverage
)
