WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, practice_code, supplier_name
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
)
SELECT source_file, practice_code, count(*) AS n_lines,
       count(DISTINCT supplier_name) AS n_suppliers,
       arg_max({'s': supplier_name}, line_no).s AS last_supplier,
       count(DISTINCT supplier_name) > 1 AS conflicting
FROM lines
GROUP BY source_file, practice_code
HAVING count(*) >= 2
