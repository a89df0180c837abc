-- Base rows equal to an earlier row in every column but row_id, with the group's first row.
SELECT row_id, first_row_id FROM (
  SELECT row_id,
    min(row_id) OVER (PARTITION BY policy_no, policy_start_date, policy_end_date, policy_issue_date, insured_name,
      chassis_no, engine_no, veh_reg_no, model, manufacturer, new_branch_name_2, office_name, net_premium,
      total_premium_payable, total_od_premium, total_tp_premium, vehicle_idv, previous_year_ncb_percentage,
      vehicle_age, business_type, new_vertical, state, month, booked, remarks) AS first_row_id
  FROM base_feed
) WHERE row_id <> first_row_id
