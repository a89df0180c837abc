-- Per vehicle and policy period, the copy with the latest booking month.
WITH k AS (
  SELECT *, corrected_chassis_no || '_' || coalesce(strftime(policy_start_date, '%Y-%m-%d %H:%M:%S'), '') || '_'
      || coalesce(strftime(policy_end_date, '%Y-%m-%d %H:%M:%S'), '') AS chassis_key,
    regexp_replace(month, '^\s+|\s+$', '', 'g') AS t
  FROM policy_terms
), p AS (
  SELECT *,
    CASE WHEN contains(t, '''') THEN regexp_extract(t, '^([A-Za-z]{3})''([0-9]{2})$', 1)
         ELSE regexp_extract(t, '^([A-Za-z]{3}) ([0-9]{2})$', 1) END AS mon,
    CASE WHEN contains(t, '''') THEN regexp_extract(t, '^([A-Za-z]{3})''([0-9]{2})$', 2)
         ELSE regexp_extract(t, '^([A-Za-z]{3}) ([0-9]{2})$', 2) END AS yy
  FROM k
), n AS (
  SELECT *, list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(mon)) AS mno
  FROM p
), f AS (
  SELECT *,
    CASE WHEN contains(t, '-') THEN
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(t, 1, 4) <> '0000'
                     AND try_strptime(t, '%Y-%m-%d') IS NOT NULL THEN t END
         WHEN mno IS NOT NULL AND mno > 0 AND yy <> '' THEN
           printf('%04d-%02d-01', CASE WHEN CAST(yy AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(yy AS INTEGER), mno)
    END AS formatted_month
  FROM n
), r AS (
  SELECT *, row_number() OVER (PARTITION BY chassis_key ORDER BY formatted_month DESC NULLS LAST, row_id) AS rn FROM f
)
SELECT chassis_key, row_id, formatted_month FROM r WHERE rn = 1
