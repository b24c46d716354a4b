SELECT pcn_code, sub_icb_code, partner_org_code AS practice_code
FROM partner_rows
WHERE end_date IS NULL
QUALIFY row_number() OVER (PARTITION BY pcn_code ORDER BY sheet_row) = 1
