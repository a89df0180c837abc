-- Vehicles passing to another owner between consecutive terms.
WITH o AS (
  SELECT corrected_chassis_no, row_id, policy_start_date, coalesce(corrected_name, '') AS owner,
    lag(coalesce(corrected_name, '')) OVER (PARTITION BY corrected_chassis_no
      ORDER BY policy_start_date, policy_end_date ASC NULLS LAST, row_id) AS previous_owner
  FROM policy_terms WHERE policy_start_date IS NOT NULL
)
SELECT corrected_chassis_no, row_id, previous_owner, owner AS new_owner, policy_start_date AS change_date
FROM o WHERE previous_owner IS NOT NULL AND previous_owner <> owner
