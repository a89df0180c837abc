-- Terms starting a day or more before the previous term of the same vehicle ends.
WITH o AS (
  SELECT row_id, policy_start_date,
    lag(policy_end_date) OVER w AS prev_end, lag(row_id) OVER w AS previous_row_id
  FROM policy_terms WHERE policy_start_date IS NOT NULL AND policy_end_date IS NOT NULL
  WINDOW w AS (PARTITION BY corrected_chassis_no ORDER BY policy_start_date, policy_end_date, row_id)
), g AS (
  SELECT *, CAST(floor((epoch_us(policy_start_date) - epoch_us(prev_end)) / 86400000000.0) AS INTEGER) AS gap FROM o
)
SELECT row_id, previous_row_id, -gap AS overlap_days FROM g WHERE gap <= -1
