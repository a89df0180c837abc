-- Rows per outcome of base cleaning; outcomes that did not occur count 0.
WITH src AS (
  SELECT b.*,
    min(row_id) OVER (PARTITION BY policy_no, policy_start_date, policy_end_date, policy_issue_date, insured_name,
      chassis_no, engine_no, veh_reg_no, model, manufacturer, new_branch_name_2, office_name, net_premium,
      total_premium_payable, total_od_premium, total_tp_premium, vehicle_idv, previous_year_ncb_percentage,
      vehicle_age, business_type, new_vertical, state, month, booked, remarks) AS first_row_id,
    regexp_replace(total_premium_payable, '^\s+|\s+$', '', 'g') AS p_txt,
    regexp_replace(policy_start_date, '^\s+|\s+$', '', 'g') AS s_txt,
    regexp_replace(policy_end_date, '^\s+|\s+$', '', 'g') AS e_txt
  FROM base_feed b
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(p_txt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(p_txt AS DOUBLE) END AS prem,
    CASE WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d')
         WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(s_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(s_txt, 7, 4) <> '0000' THEN try_strptime(s_txt, '%m/%d/%Y') END AS st,
    CASE WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d')
         WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(e_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(e_txt, 7, 4) <> '0000' THEN try_strptime(e_txt, '%m/%d/%Y') END AS et
  FROM src
), early AS (
  SELECT *,
    CASE WHEN row_id <> first_row_id THEN 'Duplicate row'
         WHEN prem IS NULL OR prem <= 0 THEN 'Invalid total_premium_payable'
         WHEN st IS NULL OR et IS NULL THEN 'Invalid policy_start_date/policy_end_date' END AS early_reason
  FROM parsed
), ranked AS (
  SELECT row_id, row_number() OVER (PARTITION BY policy_no ORDER BY prem DESC, row_id) AS rn
  FROM early WHERE early_reason IS NULL
), outcomes AS (
  SELECT COALESCE(early_reason, CASE WHEN rn > 1 THEN 'Duplicate policy, keeping highest premium' END, 'Kept') AS outcome
  FROM early LEFT JOIN ranked USING (row_id)
), labels(outcome) AS (
  VALUES ('Duplicate row'), ('Invalid total_premium_payable'), ('Invalid policy_start_date/policy_end_date'),
         ('Duplicate policy, keeping highest premium'), ('Kept')
)
SELECT l.outcome, CAST(count(o.outcome) AS BIGINT) AS rows
FROM labels l LEFT JOIN outcomes o ON o.outcome = l.outcome
GROUP BY l.outcome
