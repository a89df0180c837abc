-- One surviving row per vehicle and policy period.
WITH k AS (
  SELECT *, corrected_chassis_no || '_' || coalesce(strftime(policy_start_date, '%Y-%m-%d %H:%M:%S'), '') || '_'
      || coalesce(strftime(policy_end_date, '%Y-%m-%d %H:%M:%S'), '') AS chassis_key
  FROM policy_terms
), r AS (
  SELECT *, row_number() OVER (PARTITION BY chassis_key ORDER BY cleaned_chassis_engine_no ASC NULLS LAST,
      corrected_name ASC NULLS LAST, row_id) AS rn,
    count(*) OVER (PARTITION BY chassis_key) AS n
  FROM k
)
SELECT chassis_key, row_id, CAST(n - 1 AS BIGINT) AS dropped FROM r WHERE rn = 1
