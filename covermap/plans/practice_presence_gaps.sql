WITH files AS (SELECT DISTINCT source_file FROM supplier_extracts),
present AS (
  SELECT DISTINCT practice_code, source_file FROM supplier_extracts WHERE practice_code IS NOT NULL
),
span AS (
  SELECT practice_code, min(source_file) AS first_file, max(source_file) AS last_file
  FROM present GROUP BY practice_code
)
SELECT s.practice_code, f.source_file AS missing_file
FROM span s JOIN files f ON f.source_file > s.first_file AND f.source_file < s.last_file
WHERE NOT EXISTS (
  SELECT 1 FROM present p WHERE p.practice_code = s.practice_code AND p.source_file = f.source_file
)
