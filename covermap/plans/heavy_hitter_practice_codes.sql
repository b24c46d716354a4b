WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, practice_code
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
),
counts AS (SELECT practice_code, count(*) AS n_lines FROM lines GROUP BY practice_code),
ranked AS (
  SELECT row_number() OVER (ORDER BY n_lines DESC, practice_code)::INTEGER AS rank, practice_code, n_lines,
         n_lines / sum(n_lines) OVER () AS share
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
