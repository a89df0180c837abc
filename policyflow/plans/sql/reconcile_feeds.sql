-- Every valid policy number among the kept rows of both cleaned feeds, and how the two sides compare.
WITH base AS (
  SELECT c.*, regexp_replace(regexp_replace(policy_no, '\s', '', 'g'), '^''+', '') AS number
  FROM {clean_base_feed} c WHERE removal_reason IS NULL
), b AS (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY policy_start_date DESC, total_premium_payable DESC, row_id) AS n
  FROM base WHERE regexp_full_match(number, '[0-9]+')
), p AS (
  SELECT c.*, i.cleaned_chassis_no,
    row_number() OVER (PARTITION BY policy_no ORDER BY policy_start_date DESC, total_premium_payable DESC, c.row_id) AS n
  FROM {clean_pr_feed} c JOIN {identity_field_cleaning} i ON i.feed = 'pr' AND i.row_id = c.row_id
  WHERE removal_reason IS NULL
), compared AS (
  SELECT coalesce(b.number, p.policy_no) AS policy_no, b.row_id AS base_row_id, p.row_id AS pr_row_id,
    p.total_premium_payable - b.total_premium_payable AS premium_difference,
    b.policy_start_date::DATE <> p.policy_start_date::DATE OR b.policy_end_date::DATE <> p.policy_end_date::DATE AS period_differs,
    CASE WHEN b.row_id IS NOT NULL AND p.row_id IS NOT NULL THEN
      coalesce(nullif(b.cleaned_chassis_no, '') <> nullif(p.cleaned_chassis_no, ''), FALSE) END AS vehicle_differs
  FROM (SELECT * FROM b WHERE n = 1) b FULL JOIN (SELECT * FROM p WHERE n = 1) p ON b.number = p.policy_no
)
SELECT policy_no,
  CASE WHEN pr_row_id IS NULL THEN 'base_only' WHEN base_row_id IS NULL THEN 'pr_only'
       WHEN abs(premium_difference) > 0.01 OR period_differs OR vehicle_differs THEN 'differ' ELSE 'agree' END AS status,
  base_row_id, pr_row_id, premium_difference, period_differs, vehicle_differs
FROM compared
