WITH per_file AS (
  SELECT *
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, practice_code ORDER BY line_no DESC) = 1
),
known AS (SELECT source_file, practice_code, supplier_name FROM per_file WHERE supplier_name IS NOT NULL),
paired AS (
  SELECT lag(source_file) OVER w AS from_file, source_file AS to_file,
         lag(supplier_name) OVER w AS from_supplier, supplier_name AS to_supplier
  FROM known
  WINDOW w AS (PARTITION BY practice_code ORDER BY source_file)
)
SELECT to_file AS source_file, from_supplier, to_supplier, count(*) AS n_practices
FROM paired
WHERE from_file IS NOT NULL AND from_supplier <> to_supplier
GROUP BY to_file, from_supplier, to_supplier
