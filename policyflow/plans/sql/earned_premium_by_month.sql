-- Every covered day of every kept term as a row of its own, added up per branch and month.
WITH kept AS (
  SELECT cleaned_new_branch_name, net_premium, policy_start_date::DATE AS s, policy_end_date::DATE AS e, row_id
  FROM policy_terms JOIN {dedupe_policy_terms} USING (row_id)
  WHERE isfinite(net_premium) AND policy_start_date::DATE < policy_end_date::DATE
), days AS (
  SELECT cleaned_new_branch_name, row_id, net_premium / (e - s) AS earned, unnest(generate_series(s::TIMESTAMP, e - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
  FROM kept
)
SELECT cleaned_new_branch_name, date_trunc('month', day)::DATE AS month_start, count(DISTINCT row_id) AS policies,
  count(*) AS covered_days, sum(earned) AS earned_premium
FROM days GROUP BY ALL
