-- After vehicle-term deduplication, one row per policy number and period.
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
  SELECT *, row_number() OVER (PARTITION BY policy_key ORDER BY chassis_key, row_id) AS pn,
    count(*) OVER (PARTITION BY policy_key) AS n
  FROM v WHERE rn = 1
)
SELECT policy_key, row_id, chassis_key, CAST(n - 1 AS BIGINT) AS dropped FROM p WHERE pn = 1
