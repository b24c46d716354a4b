WITH files AS (
  SELECT source_file, row_number() OVER (ORDER BY source_file) AS i
  FROM (SELECT DISTINCT source_file FROM supplier_extracts)
),
present AS (
  SELECT DISTINCT f.i, s.practice_code
  FROM supplier_extracts s JOIN files f ON s.source_file = f.source_file
  WHERE s.practice_code IS NOT NULL
),
firsts AS (SELECT practice_code, min(i) AS first_i FROM present GROUP BY practice_code)
SELECT f.source_file,
       (SELECT count(*) FROM present p WHERE p.i = f.i) AS n_present,
       (SELECT count(*) FROM firsts x WHERE x.first_i = f.i) AS n_new,
       (SELECT count(*) FROM present p WHERE p.i = f.i - 1
          AND NOT EXISTS (SELECT 1 FROM present q WHERE q.i = f.i AND q.practice_code = p.practice_code)) AS n_gone,
       (SELECT count(*) FROM present p JOIN firsts x USING (practice_code)
          WHERE p.i = f.i AND x.first_i < f.i - 1
          AND NOT EXISTS (SELECT 1 FROM present q WHERE q.i = f.i - 1 AND q.practice_code = p.practice_code)) AS n_returning
FROM files f
