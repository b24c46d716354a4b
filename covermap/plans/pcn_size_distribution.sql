WITH sizes AS (
  SELECT pcn_code, count(*) AS n_practices
  FROM partner_rows
  WHERE end_date IS NULL AND pcn_code IS NOT NULL
  GROUP BY pcn_code
),
dist AS (
  SELECT n_practices, count(*) AS n_networks FROM sizes GROUP BY n_practices
)
SELECT n_practices, n_networks,
       sum(n_networks) OVER (ORDER BY n_practices) / sum(n_networks) OVER () AS cumulative_share
FROM dist
