WITH files AS (
  SELECT source_file, row_number() OVER (ORDER BY source_file DESC) AS r
  FROM (SELECT DISTINCT source_file FROM supplier_extracts)
),
per_file AS (
  SELECT s.*, f.r
  FROM supplier_extracts s JOIN files f ON s.source_file = f.source_file
  WHERE s.practice_code IS NOT NULL AND f.r <= 2
  QUALIFY row_number() OVER (PARTITION BY s.source_file, s.practice_code ORDER BY s.line_no DESC) = 1
),
counts AS (
  SELECT pcn_code,
         count(*) FILTER (WHERE r = 2 AND supplier_name = 'EMIS') AS emis_old,
         count(*) FILTER (WHERE r = 1 AND supplier_name = 'EMIS') AS emis_new,
         count(*) FILTER (WHERE r = 2 AND supplier_name = 'TPP') AS tpp_old,
         count(*) FILTER (WHERE r = 1 AND supplier_name = 'TPP') AS tpp_new
  FROM per_file
  WHERE pcn_code IS NOT NULL
  GROUP BY pcn_code
)
SELECT pcn_code, emis_old, emis_new, tpp_old, tpp_new,
       emis_new - emis_old AS emis_change, tpp_new - tpp_old AS tpp_change
FROM counts
WHERE emis_new <> emis_old OR tpp_new <> tpp_old
