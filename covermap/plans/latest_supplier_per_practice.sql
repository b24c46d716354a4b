SELECT practice_code, source_file, line_no, supplier_name, pcn_code, sub_icb_code
FROM supplier_extracts
WHERE practice_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
