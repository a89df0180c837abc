-- First 1000 terms by vehicle, owner, start and row id.
SELECT CAST(row_number() OVER (ORDER BY corrected_chassis_no ASC NULLS LAST, corrected_name ASC NULLS LAST,
    policy_start_date ASC NULLS LAST, row_id) AS INTEGER) AS position,
  row_id, corrected_chassis_no, corrected_name, policy_start_date
FROM policy_terms
ORDER BY position LIMIT 1000
