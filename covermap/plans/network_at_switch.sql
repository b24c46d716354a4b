WITH known AS (
  SELECT source_file, practice_code, supplier_name
  FROM supplier_extracts
  WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, practice_code ORDER BY line_no DESC) = 1
),
suppliers AS (SELECT * FROM known WHERE supplier_name IS NOT NULL),
switches AS (
  SELECT practice_code, source_file AS to_file, lag(supplier_name) OVER w AS from_supplier, supplier_name AS to_supplier,
         try_strptime(regexp_extract(source_file, '^regmap-(\d{4}-\d{2})\.csv$', 1) || '-01', '%Y-%m-%d')::DATE AS switch_date
  FROM suppliers
  WINDOW w AS (PARTITION BY practice_code ORDER BY source_file)
  QUALIFY from_supplier <> to_supplier
),
read AS (
  SELECT *, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE END AS starts,
         coalesce(
           CASE WHEN regexp_full_match(trim(end_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(end_date), '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(trim(end_date), '\d{2}/\d{2}/\d{4}') THEN try_strptime(trim(end_date), '%d/%m/%Y') END,
           CASE WHEN regexp_full_match(trim(end_date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(trim(end_date), '%Y-%m-%d %H:%M:%S') END
         )::DATE AS ends
  FROM partner_rows
),
periods AS (
  SELECT partner_org_code AS practice_code, pcn_code, starts, ends, min(sheet_row) AS sheet_row
  FROM read
  WHERE starts IS NOT NULL AND (end_date IS NULL OR ends >= starts)
  GROUP BY ALL
),
networks AS (
  SELECT s.practice_code, s.to_file, p.pcn_code
  FROM switches s JOIN periods p ON p.practice_code = s.practice_code AND starts <= switch_date AND (ends IS NULL OR ends >= switch_date)
  QUALIFY row_number() OVER (PARTITION BY s.practice_code, s.to_file ORDER BY starts DESC, sheet_row DESC) = 1
),
colleagues AS (
  SELECT DISTINCT s.practice_code, s.to_file, s.to_supplier, p.practice_code AS colleague
  FROM switches s JOIN networks n USING (practice_code, to_file)
  JOIN periods p ON p.pcn_code = n.pcn_code AND p.practice_code <> s.practice_code AND starts <= switch_date AND (ends IS NULL OR ends >= switch_date)
),
counts AS (
  SELECT practice_code, to_file, count(*) AS n_colleagues,
         count(*) FILTER (WHERE to_supplier = (
           SELECT max_by(k.supplier_name, k.source_file) FROM suppliers k
           WHERE k.practice_code = colleagues.colleague AND k.source_file < colleagues.to_file)) AS n_already
  FROM colleagues GROUP BY ALL
)
SELECT s.practice_code, s.to_file, from_supplier, to_supplier, switch_date, pcn_code,
       coalesce(n_colleagues, 0) AS n_colleagues, coalesce(n_already, 0) AS n_already
FROM switches s LEFT JOIN networks USING (practice_code, to_file) LEFT JOIN counts USING (practice_code, to_file)
