-- Longest cleaned model per registered vehicle.
WITH r AS (
  SELECT * FROM policy_terms
  WHERE cleaned_veh_reg_no IS NOT NULL AND cleaned_veh_reg_no <> '' AND cleaned_veh_reg_no <> 'new'
), best AS (
  SELECT cleaned_veh_reg_no, cleaned_model,
    row_number() OVER (PARTITION BY cleaned_veh_reg_no ORDER BY length(cleaned_model) DESC, row_id) AS rn
  FROM r WHERE cleaned_model IS NOT NULL
)
SELECT g.cleaned_veh_reg_no, coalesce(b.cleaned_model, '') AS canonical_model, CAST(g.n AS BIGINT) AS rows
FROM (SELECT cleaned_veh_reg_no, count(*) AS n FROM r GROUP BY 1) g
LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (cleaned_veh_reg_no)
