SELECT DISTINCT ON (source_file, line_no)
       source_file, line_no, publication, extract_date, practice_code, practice_name,
       practice_postcode, sub_icb_code, pcn_code, pcn_name, supplier_name, ingested_at
FROM supplier_extracts
