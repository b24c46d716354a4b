WITH rows AS (SELECT source_file, line_no, ingested_at, count(*) AS copies FROM supplier_extracts GROUP BY ALL),
files AS (SELECT source_file, min(ingested_at) AS first_line_at FROM rows GROUP BY ALL),
lines AS (SELECT *, ingested_at > first_line_at + INTERVAL 14 DAY AS late FROM rows JOIN files USING (source_file)),
new AS (SELECT first_line_at::DATE AS arrival_day, count(*) AS new_files FROM files GROUP BY ALL)
SELECT ingested_at::DATE AS arrival_day, count(*) FILTER (WHERE NOT late) AS on_time_lines,
       count(*) FILTER (WHERE late) AS late_lines, sum(copies - 1)::BIGINT AS repeated_lines,
       coalesce(any_value(new_files), 0) AS new_files
FROM lines LEFT JOIN new ON new.arrival_day = ingested_at::DATE
GROUP BY 1
