WITH coverage AS (
  SELECT * FROM (
    WITH active AS (SELECT * FROM partner_rows WHERE end_date IS NULL),
    latest AS (
      SELECT practice_code, supplier_name FROM supplier_extracts WHERE practice_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
    )
    SELECT a.pcn_code,
           count(*) FILTER (WHERE l.supplier_name = 'EMIS') AS "EMIS",
           count(*) FILTER (WHERE l.supplier_name = 'TPP') AS "TPP"
    FROM active a JOIN latest l ON a.partner_org_code = l.practice_code
    WHERE a.pcn_code IS NOT NULL AND l.supplier_name IS NOT NULL
    GROUP BY a.pcn_code
  )
),
totals AS (
  SELECT 'EMIS' AS category, coalesce(sum("EMIS"), 0)::BIGINT AS total FROM coverage
  UNION ALL
  SELECT 'TPP', coalesce(sum("TPP"), 0)::BIGINT FROM coverage
)
SELECT category, total, 'Total ' || category || ' Practices: ' || total::VARCHAR AS caption
FROM totals
