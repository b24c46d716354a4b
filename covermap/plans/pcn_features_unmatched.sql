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
,
codes AS (SELECT feature_id, properties['code'] AS code FROM pcn_features)
SELECT 'no_feature' AS side, c.pcn_code, NULL::BIGINT AS feature_id, c."EMIS", c."TPP"
FROM coverage c
WHERE NOT EXISTS (SELECT 1 FROM codes f WHERE f.code = c.pcn_code)
UNION ALL
SELECT 'no_network', f.code, f.feature_id, NULL::BIGINT, NULL::BIGINT
FROM codes f
WHERE f.code IS NULL OR NOT EXISTS (SELECT 1 FROM coverage c WHERE c.pcn_code = f.code)
