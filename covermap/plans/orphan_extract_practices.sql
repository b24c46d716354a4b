WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, practice_code
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
)
SELECT practice_code, count(*) AS n_lines, min(source_file) AS first_file, max(source_file) AS last_file
FROM lines
WHERE practice_code NOT IN (SELECT partner_org_code FROM partner_rows WHERE partner_org_code IS NOT NULL)
GROUP BY practice_code
