WITH per_file AS (
  SELECT *
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, practice_code ORDER BY line_no DESC) = 1
)
SELECT source_file, sub_icb_code, count(*) AS n_practices,
       count(*) FILTER (WHERE supplier_name = 'EMIS') AS "EMIS",
       count(*) FILTER (WHERE supplier_name = 'TPP') AS "TPP",
       CASE WHEN count(*) FILTER (WHERE supplier_name IN ('EMIS', 'TPP')) > 0
            THEN count(*) FILTER (WHERE supplier_name = 'EMIS') / count(*) FILTER (WHERE supplier_name IN ('EMIS', 'TPP')) END AS emis_share
FROM per_file
WHERE sub_icb_code IS NOT NULL
GROUP BY source_file, sub_icb_code
