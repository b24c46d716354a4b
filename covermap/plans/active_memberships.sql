SELECT sheet_row, partner_org_code AS practice_code, pcn_code, sub_icb_code
FROM partner_rows
WHERE end_date IS NULL
