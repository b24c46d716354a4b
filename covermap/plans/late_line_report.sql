WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, practice_code, ingested_at
  FROM supplier_extracts
),
arrivals AS (SELECT source_file, min(ingested_at) AS arrival FROM lines GROUP BY source_file),
late AS (
  SELECT l.*, epoch_us(l.ingested_at - a.arrival) / 86400000000.0 AS delay_days
  FROM lines l JOIN arrivals a USING (source_file)
)
SELECT source_file, line_no, practice_code, ingested_at, delay_days,
       (SELECT count(*) FROM arrivals o WHERE o.source_file > late.source_file AND o.arrival < late.ingested_at) AS later_files_before
FROM late
WHERE delay_days > 14
