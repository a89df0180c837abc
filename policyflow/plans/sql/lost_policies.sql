-- Rejected rows of both feeds for which no kept row has the same valid policy number, or the same chassis and start date.
WITH rows AS (
  SELECT 'base' AS feed, row_id, removal_reason, regexp_replace(regexp_replace(policy_no, '\s', '', 'g'), '^''+', '') AS number,
    cleaned_chassis_no AS chassis, policy_start_date::DATE AS start
  FROM {clean_base_feed}
  UNION ALL
  SELECT 'pr', c.row_id, removal_reason, policy_no, cleaned_chassis_no, policy_start_date::DATE
  FROM {clean_pr_feed} c JOIN {identity_field_cleaning} i ON i.feed = 'pr' AND i.row_id = c.row_id
), judged AS (
  SELECT * EXCLUDE (number), CASE WHEN regexp_full_match(number, '[0-9]+') THEN number END AS policy_no FROM rows
)
SELECT feed, row_id, removal_reason, policy_no FROM judged j
WHERE removal_reason IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM judged k WHERE k.removal_reason IS NULL AND k.policy_no = j.policy_no)
  AND NOT EXISTS (SELECT 1 FROM judged k WHERE k.removal_reason IS NULL AND k.chassis <> '' AND k.chassis = j.chassis AND k.start = j.start)
