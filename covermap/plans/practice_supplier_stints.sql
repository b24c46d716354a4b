WITH per_file AS (
  SELECT *
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, practice_code ORDER BY line_no DESC) = 1
),
known AS (SELECT source_file, practice_code, supplier_name FROM per_file WHERE supplier_name IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(supplier_name) OVER w = supplier_name THEN 0 ELSE 1 END AS starts
  FROM known
  WINDOW w AS (PARTITION BY practice_code ORDER BY source_file)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY practice_code ORDER BY source_file) AS stint FROM marked
)
SELECT practice_code, min(source_file) AS first_file, any_value(supplier_name) AS supplier_name,
       max(source_file) AS last_file, count(*) AS n_files
FROM runs
GROUP BY practice_code, stint
