SELECT DISTINCT ON (source_file, line_no)
       source_file, line_no, practice_code, supplier_name, pcn_code, extract_date,
       coalesce(
         CASE WHEN regexp_full_match(extract_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(extract_date, '%Y-%m-%d')::DATE END,
         CASE WHEN regexp_full_match(extract_date, '\d{2}[A-Za-z]{3}\d{4}')
              THEN try_strptime(substr(extract_date, 1, 2) || upper(substr(extract_date, 3, 1)) || lower(substr(extract_date, 4, 2)) || substr(extract_date, 6), '%d%b%Y')::DATE END
       ) AS parsed_extract_date,
       ingested_at
FROM supplier_extracts
