WITH per_file AS (
  SELECT *
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, practice_code ORDER BY line_no DESC) = 1
)
SELECT source_file, supplier_name, count(*) AS n_practices
FROM per_file
GROUP BY source_file, supplier_name
