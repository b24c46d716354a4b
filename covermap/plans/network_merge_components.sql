WITH RECURSIVE edges AS (
  SELECT DISTINCT a.pcn_code AS src, b.pcn_code AS dst
  FROM partner_rows a JOIN partner_rows b ON a.partner_org_code = b.partner_org_code
  WHERE a.pcn_code IS NOT NULL AND b.pcn_code IS NOT NULL
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
comp AS (SELECT src AS pcn_code, min(dst) AS component FROM reach GROUP BY src)
SELECT pcn_code, component, count(*) OVER (PARTITION BY component) AS n_networks
FROM comp
