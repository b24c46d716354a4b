WITH active AS (
  SELECT * FROM partner_rows WHERE end_date IS NULL AND pcn_code IS NOT NULL
),
agg AS (
  SELECT pcn_code,
         list_sort(list_distinct(list(sub_icb_code) FILTER (WHERE sub_icb_code IS NOT NULL))) AS parents,
         bool_or(sub_icb_code IS NULL) AS has_null,
         arg_min({'v': sub_icb_code}, sheet_row).v AS first_parent
  FROM active
  GROUP BY pcn_code
)
SELECT pcn_code, (len(coalesce(parents, [])) + has_null::INTEGER)::INTEGER AS n_values,
       coalesce(parents, []::VARCHAR[]) AS parents, has_null, first_parent
FROM agg
WHERE len(coalesce(parents, [])) + has_null::INTEGER >= 2
