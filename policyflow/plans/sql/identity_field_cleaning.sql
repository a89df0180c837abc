-- Cleaned identity fields of every row of both feeds.
WITH u AS (
  SELECT 'base' AS feed, row_id, chassis_no AS c, engine_no AS e, insured_name AS n, veh_reg_no AS r,
    coalesce(new_branch_name_2, office_name) AS b, model AS m FROM base_feed
  UNION ALL
  SELECT 'pr', row_id, chassis_number, engine_number, insured_name, reg_no, location, model_name FROM pr_feed
), c AS (
  SELECT feed, row_id,
    lower(regexp_replace(c, '[^A-Za-z0-9]', '', 'g')) AS cleaned_chassis_no,
    lower(regexp_replace(e, '[^A-Za-z0-9]', '', 'g')) AS cleaned_engine_no,
    lower(regexp_replace(n, '[^A-Za-z0-9]', '', 'g')) AS cleaned_insured_name,
    lower(regexp_replace(r, '[^A-Za-z0-9]', '', 'g')) AS cleaned_veh_reg_no,
    lower(regexp_replace(b, '[^A-Za-z0-9]', '', 'g')) AS cleaned_new_branch_name,
    lower(regexp_replace(m, '[^A-Za-z0-9]', '', 'g')) AS cleaned_model
  FROM u
)
SELECT *, coalesce(cleaned_chassis_no, '') || '_' || coalesce(cleaned_engine_no, '') AS chassis_engine_no FROM c
