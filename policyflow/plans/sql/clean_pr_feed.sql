-- Every PR row with its outcome, cleaned policy number, parsed dates, duration and tax columns.
WITH t AS (
  SELECT p.*,
    regexp_replace(regexp_replace(policy_number, '\s', '', 'g'), '^''+', '') AS pn,
    regexp_replace(net_premium, '^\s+|\s+$', '', 'g') AS n_txt,
    regexp_replace(policy_start_date, '^\s+|\s+$', '', 'g') AS s_txt,
    regexp_replace(policy_end_date, '^\s+|\s+$', '', 'g') AS e_txt,
    regexp_replace(policy_issue_date, '^\s+|\s+$', '', 'g') AS i_txt
  FROM pr_feed p
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(pn, '[0-9]+') THEN pn END AS pol,
    CASE WHEN regexp_full_match(n_txt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(n_txt AS DOUBLE) END AS net,
    CASE WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d')
         WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(s_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(s_txt, 7, 4) <> '0000' THEN try_strptime(s_txt, '%m/%d/%Y') END AS st,
    CASE WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d')
         WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(e_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(e_txt, 7, 4) <> '0000' THEN try_strptime(e_txt, '%m/%d/%Y') END AS et,
    CASE WHEN regexp_full_match(i_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(i_txt, 1, 4) <> '0000' THEN try_strptime(i_txt, '%Y-%m-%d')
         WHEN regexp_full_match(i_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(i_txt, 1, 4) <> '0000' THEN try_strptime(i_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(i_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(i_txt, 7, 4) <> '0000' THEN try_strptime(i_txt, '%m/%d/%Y') END AS it
  FROM t
), dur AS (
  SELECT *, CAST(floor((epoch_us(et) - epoch_us(st)) / 86400000000.0) AS BIGINT) AS days FROM parsed
), local AS (
  SELECT *, CAST(trunc(days / 30.0) AS INTEGER) AS months,
    coalesce(strftime(st, '%Y-%m-%d %H:%M:%S'), '') || '_' || coalesce(strftime(et, '%Y-%m-%d %H:%M:%S'), '') || '_' || coalesce(pol, '') AS pkey,
    CASE WHEN pol IS NULL THEN 'Invalid policy number'
         WHEN nop IS DISTINCT FROM 1 THEN '`nop` != 1'
         WHEN net IS NULL OR net <= 0 THEN 'Invalid total_premium'
         WHEN st IS NULL OR et IS NULL THEN 'Invalid policy_start_date/policy_end_date'
         WHEN trunc(days / 30.0) <= 10 THEN 'Policy duration <= 10 months' END AS local_reason
  FROM dur
), ranked AS (
  SELECT row_id, row_number() OVER (PARTITION BY pkey ORDER BY it DESC NULLS LAST, row_id) AS rn
  FROM local WHERE local_reason IS NULL
), tagged AS (
  SELECT l.*, COALESCE(local_reason, CASE WHEN r.rn > 1 THEN 'Duplicate policy, keeping latest issue date' END) AS removal_reason
  FROM local l LEFT JOIN ranked r USING (row_id)
)
SELECT row_id, removal_reason, pol AS policy_no, st AS policy_start_date, et AS policy_end_date,
  months AS policy_duration_months, net AS net_premium,
  CASE WHEN removal_reason IS NULL THEN net * 0.18 END AS gst,
  CASE WHEN removal_reason IS NULL THEN net + net * 0.18 END AS total_premium_payable
FROM tagged
