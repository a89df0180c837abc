-- Terms dropped as duplicate vehicle terms, then as duplicate policy terms, with the reason.
WITH k AS (
  SELECT *, corrected_chassis_no || '_' || coalesce(strftime(policy_start_date, '%Y-%m-%d %H:%M:%S'), '') || '_'
      || coalesce(strftime(policy_end_date, '%Y-%m-%d %H:%M:%S'), '') AS chassis_key,
    coalesce(policy_no, '') || '_' || coalesce(strftime(policy_start_date, '%Y-%m-%d %H:%M:%S'), '') || '_'
      || coalesce(strftime(policy_end_date, '%Y-%m-%d %H:%M:%S'), '') AS policy_key
  FROM policy_terms
), v AS (
  SELECT *, row_number() OVER (PARTITION BY chassis_key ORDER BY cleaned_chassis_engine_no ASC NULLS LAST,
      corrected_name ASC NULLS LAST, row_id) AS rn
  FROM k
), p AS (
  SELECT row_id, row_number() OVER (PARTITION BY policy_key ORDER BY chassis_key, row_id) AS pn FROM v WHERE rn = 1
)
SELECT v.row_id,
  CASE WHEN v.rn > 1 THEN 'Duplicate vehicle term' ELSE 'Duplicate policy term' END AS removal_reason,
  v.policy_no, v.corrected_chassis_no, v.policy_start_date, v.policy_end_date
FROM v LEFT JOIN p USING (row_id)
WHERE v.rn > 1 OR p.pn > 1
