-- Both feeds stacked on their shared canonical text columns, tagged with their source.
SELECT 'base' AS feed, row_id, 'finalwith_2024_base' AS file_source, booked, policy_no, policy_start_date,
  policy_end_date, insured_name, chassis_no, engine_no, veh_reg_no, model, manufacturer,
  coalesce(new_branch_name_2, office_name) AS new_branch_name_2, month
FROM base_feed
UNION ALL
SELECT 'pr', row_id, 'processed_pr_24', NULL, policy_number, policy_start_date, policy_end_date, insured_name,
  chassis_number, engine_number, reg_no, model_name, make_name, location, month
FROM pr_feed
