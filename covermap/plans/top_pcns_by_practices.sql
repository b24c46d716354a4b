WITH sizes AS (
  SELECT pcn_code, count(*) AS n_practices
  FROM partner_rows
  WHERE end_date IS NULL AND pcn_code IS NOT NULL
  GROUP BY pcn_code
)
SELECT rank, pcn_code, n_practices FROM (
  SELECT row_number() OVER (ORDER BY n_practices DESC, pcn_code)::INTEGER AS rank, pcn_code, n_practices
  FROM sizes
)
WHERE rank <= 10
