WITH per_file AS (
  SELECT *
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, practice_code ORDER BY line_no DESC) = 1
),
known AS (
  SELECT source_file, sub_icb_code, supplier_name, lag(supplier_name) OVER (PARTITION BY practice_code ORDER BY source_file) AS before
  FROM per_file WHERE supplier_name IS NOT NULL
),
dated AS (
  SELECT DISTINCT source_file, try_strptime(regexp_extract(source_file, '^regmap-(\d{4}-\d{2})\.csv$', 1) || '-01', '%Y-%m-%d')::DATE AS day
  FROM supplier_extracts
),
switches AS (SELECT day, sub_icb_code FROM known JOIN dated USING (source_file) WHERE before <> supplier_name),
areas AS (SELECT source_file, sub_icb_code, count(*) AS n_practices FROM per_file WHERE sub_icb_code IS NOT NULL GROUP BY ALL)
SELECT a.source_file, a.sub_icb_code, n_practices, count(s.day) AS n_switches, count(s.day) / n_practices AS switch_rate
FROM areas a JOIN dated d USING (source_file)
LEFT JOIN switches s ON s.sub_icb_code = a.sub_icb_code AND s.day <= d.day AND s.day > d.day - 365
WHERE d.day IS NOT NULL
GROUP BY a.source_file, a.sub_icb_code, n_practices
