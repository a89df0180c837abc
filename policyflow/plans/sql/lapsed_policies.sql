-- Ended terms with no renewal within five days.
WITH h AS (
  SELECT *,
    lead(policy_start_date) OVER w AS next_start,
    lead(row_id) OVER w AS next_row_id,
    lag(policy_no) OVER w AS prev_policy_no,
    lag(policy_end_date) OVER w AS prev_end,
    lag(row_id) OVER w AS prev_row_id
  FROM policy_terms
  WINDOW w AS (PARTITION BY corrected_chassis_no, coalesce(corrected_name, '')
               ORDER BY policy_start_date ASC NULLS LAST, policy_end_date ASC NULLS LAST, row_id)
), g AS (
  SELECT *,
    CASE WHEN next_row_id IS NOT NULL THEN CAST(floor((epoch_us(next_start) - epoch_us(policy_end_date)) / 86400000000.0) AS INTEGER) END AS gap_to_next,
    CASE WHEN prev_row_id IS NOT NULL THEN CAST(floor((epoch_us(policy_start_date) - epoch_us(prev_end)) / 86400000000.0) AS INTEGER) END AS gap_from_prev
  FROM h
), s AS (
  SELECT *,
    coalesce(gap_from_prev BETWEEN 0 AND 5, false) AS linked,
    CASE WHEN gap_to_next BETWEEN 0 AND 5 THEN 1
         WHEN policy_end_date > TIMESTAMP '2024-06-30 00:00:00' THEN 2 ELSE 0 END AS renewed_flag
  FROM g
)
SELECT row_id, policy_no, corrected_chassis_no, corrected_name, policy_end_date, next_start
FROM s WHERE renewed_flag = 0 AND policy_end_date IS NOT NULL
