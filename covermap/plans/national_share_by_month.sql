WITH per_file AS (
  SELECT *
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, practice_code ORDER BY line_no DESC) = 1
)
SELECT source_file, count(*) AS n_practices,
       count(*) FILTER (WHERE supplier_name = 'EMIS') AS "EMIS",
       count(*) FILTER (WHERE supplier_name = 'TPP') AS "TPP",
       count(*) FILTER (WHERE supplier_name = 'Unknown') AS "Unknown",
       count(*) FILTER (WHERE supplier_name IS NOT NULL AND supplier_name NOT IN ('EMIS', 'TPP', 'Unknown')) AS other,
       count(*) FILTER (WHERE supplier_name IS NULL) AS missing,
       CASE WHEN count(*) FILTER (WHERE supplier_name IN ('EMIS', 'TPP')) > 0
            THEN count(*) FILTER (WHERE supplier_name = 'EMIS') / count(*) FILTER (WHERE supplier_name IN ('EMIS', 'TPP')) END AS emis_share
FROM per_file
GROUP BY source_file
