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
),
stints AS (
  SELECT practice_code, stint, min(source_file) AS first_file, any_value(supplier_name) AS supplier_name,
         max(source_file) AS last_file, count(*) AS n_files
  FROM runs
  GROUP BY practice_code, stint
),
completed AS (
  SELECT s.supplier_name, s.n_files
  FROM stints s
  WHERE EXISTS (SELECT 1 FROM stints t WHERE t.practice_code = s.practice_code AND t.stint > s.stint)
),
ranked AS (
  SELECT supplier_name, n_files,
         row_number() OVER (PARTITION BY supplier_name ORDER BY n_files) AS pos,
         count(*) OVER (PARTITION BY supplier_name) AS total
  FROM completed
)
SELECT supplier_name,
       max(total) AS n_completed_stints,
       min(n_files) AS min_files,
       min(CASE WHEN pos = (total + 1) // 2 THEN n_files END) AS median_files,
       min(CASE WHEN pos = (total * 9 + 9) // 10 THEN n_files END) AS p90_files,
       max(n_files) AS max_files,
       avg(n_files) AS mean_files
FROM ranked
GROUP BY supplier_name
