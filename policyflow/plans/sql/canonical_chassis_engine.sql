-- Longest chassis and engine per registered vehicle and model.
WITH r AS (
  SELECT cleaned_veh_reg_no, cleaned_model, row_id,
    split_part(cleaned_chassis_engine_no, '_', 1) AS chassis,
    CASE WHEN strpos(cleaned_chassis_engine_no, '_') > 0
         THEN substr(cleaned_chassis_engine_no, strpos(cleaned_chassis_engine_no, '_') + 1) ELSE '' END AS engine
  FROM policy_terms
  WHERE cleaned_veh_reg_no IS NOT NULL AND cleaned_veh_reg_no <> '' AND cleaned_veh_reg_no <> 'new'
    AND cleaned_model IS NOT NULL
), c AS (
  SELECT cleaned_veh_reg_no, cleaned_model, chassis,
    row_number() OVER (PARTITION BY cleaned_veh_reg_no, cleaned_model ORDER BY length(chassis) DESC, row_id) AS rn
  FROM r WHERE chassis <> ''
), e AS (
  SELECT cleaned_veh_reg_no, cleaned_model, engine,
    row_number() OVER (PARTITION BY cleaned_veh_reg_no, cleaned_model ORDER BY length(engine) DESC, row_id) AS rn
  FROM r WHERE engine <> ''
)
SELECT g.cleaned_veh_reg_no, g.cleaned_model, coalesce(c.chassis, '') AS canonical_chassis,
  coalesce(e.engine, '') AS canonical_engine, CAST(g.n AS BIGINT) AS rows
FROM (SELECT cleaned_veh_reg_no, cleaned_model, count(*) AS n FROM r GROUP BY 1, 2) g
LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (cleaned_veh_reg_no, cleaned_model)
LEFT JOIN (SELECT * FROM e WHERE rn = 1) e USING (cleaned_veh_reg_no, cleaned_model)
