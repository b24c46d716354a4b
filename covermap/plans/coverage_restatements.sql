WITH files AS (SELECT source_file AS as_of_file, min(ingested_at) + INTERVAL 14 DAY AS published_at FROM supplier_extracts GROUP BY ALL),
active AS (SELECT partner_org_code AS practice_code, pcn_code FROM partner_rows WHERE end_date IS NULL AND pcn_code IS NOT NULL),
latest AS (
  SELECT view, as_of_file, practice_code, max_by(coalesce(supplier_name, ''), (source_file, line_no)) AS supplier_name
  FROM supplier_extracts
  JOIN files ON source_file <= as_of_file
  JOIN (VALUES ('published'), ('final')) v(view) ON view = 'final' OR ingested_at <= published_at
  GROUP BY ALL
),
counts AS (
  SELECT as_of_file AS source_file, pcn_code,
         count(*) FILTER (WHERE view = 'published' AND supplier_name = 'EMIS') AS emis_published,
         count(*) FILTER (WHERE view = 'final' AND supplier_name = 'EMIS') AS emis_final,
         count(*) FILTER (WHERE view = 'published' AND supplier_name = 'TPP') AS tpp_published,
         count(*) FILTER (WHERE view = 'final' AND supplier_name = 'TPP') AS tpp_final,
         count(*) FILTER (WHERE view = 'published' AND supplier_name = 'Unknown') AS unknown_published,
         count(*) FILTER (WHERE view = 'final' AND supplier_name = 'Unknown') AS unknown_final
  FROM active JOIN latest USING (practice_code)
  GROUP BY ALL
)
SELECT * FROM counts
WHERE emis_published <> emis_final OR tpp_published <> tpp_final OR unknown_published <> unknown_final
