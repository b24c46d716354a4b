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
),
switches AS (SELECT to_file, to_supplier FROM paired WHERE from_file IS NOT NULL AND from_supplier <> to_supplier),
present AS (SELECT source_file, count(*) AS n_practices FROM known GROUP BY source_file)
SELECT p.source_file,
       p.n_practices,
       count(s.to_file) AS n_switched,
       count(s.to_file) FILTER (WHERE s.to_supplier = 'EMIS') AS n_to_emis,
       count(s.to_file) FILTER (WHERE s.to_supplier = 'TPP') AS n_to_tpp,
       count(s.to_file)::DOUBLE / p.n_practices AS switch_rate
FROM present p
LEFT JOIN switches s ON s.to_file = p.source_file
GROUP BY p.source_file, p.n_practices
