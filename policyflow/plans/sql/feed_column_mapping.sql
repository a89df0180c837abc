-- Canonical name of every column of both staged feeds; unknown names map to themselves.
WITH cols AS (
  SELECT 'base' AS feed, column_name FROM (DESCRIBE base_feed)
  UNION ALL
  SELECT 'pr' AS feed, column_name FROM (DESCRIBE pr_feed)
), aliases(alias, canonical, base_only) AS (
  VALUES ('policy_no.', 'policy_no', false), ('policy_number', 'policy_no', false),
    ('net_tp_premium_/_war_&_srcc', 'total_tp_premium', false), ('net_od_premium', 'total_od_premium', false),
    ('model_name', 'model', false), ('manufacturer/make', 'manufacturer', false), ('make_name', 'manufacturer', false),
    ('variant', 'model_variant', false), ('age', 'vehicle_age', false), ('reg_no', 'veh_reg_no', false),
    ('chassis_number', 'chassis_no', false), ('engine_number', 'engine_no', false), ('enginenumber', 'engine_no', false),
    ('previous_year_ncb_%', 'previous_year_ncb_percentage', false),
    ('ncb_%_previous_year', 'previous_year_ncb_percentage', false),
    ('new_branch_name__2', 'new_branch_name_2', false), ('location', 'new_branch_name_2', false),
    ('office_name', 'new_branch_name_2', true), ('system_channel', 'new_vertical', false),
    ('channel', 'new_vertical', false), ('biztype', 'business_type', false), ('sum_insured', 'vehicle_idv', false),
    ('total_sum_insured', 'vehicle_idv', false),
    ('state2', 'state', false)
)
SELECT c.feed, c.column_name, coalesce(a.canonical, c.column_name) AS canonical_name
FROM cols c LEFT JOIN aliases a ON a.alias = c.column_name AND (c.feed = 'base' OR NOT a.base_only)
