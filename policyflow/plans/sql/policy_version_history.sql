-- Readable base rows per policy in order of issue; each change of period or premium opens a version.
WITH t AS (
  SELECT row_id, regexp_replace(regexp_replace(policy_no, '\s', '', 'g'), '^''+', '') AS policy_no,
    regexp_replace(total_premium_payable, '^\s+|\s+$', '', 'g') AS p_txt,
    [regexp_replace(x, '^\s+|\s+$', '', 'g') FOR x IN [policy_issue_date, policy_start_date, policy_end_date]] AS texts
  FROM base_feed
), parsed AS (
  SELECT row_id, policy_no, CASE WHEN regexp_full_match(p_txt, '-?[0-9]+(\.[0-9]+)?') THEN CAST(p_txt AS DOUBLE) END AS premium,
    [CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND x[1:4] <> '0000' THEN try_strptime(x, '%Y-%m-%d')
          WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND x[1:4] <> '0000' THEN try_strptime(x, '%Y-%m-%d %H:%M:%S')
          WHEN regexp_full_match(x, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND x[7:10] <> '0000' THEN try_strptime(x, '%m/%d/%Y') END::DATE FOR x IN texts] AS dates
  FROM t WHERE regexp_full_match(policy_no, '[0-9]+')
), ordered AS (
  SELECT *, lag([dates[2]::VARCHAR, dates[3]::VARCHAR, premium::VARCHAR]) OVER (PARTITION BY policy_no ORDER BY dates[1], row_id) AS before
  FROM parsed WHERE premium > 0 AND dates[1] IS NOT NULL AND dates[2] IS NOT NULL AND dates[3] IS NOT NULL
), opened AS (
  SELECT * FROM ordered WHERE before IS DISTINCT FROM [dates[2]::VARCHAR, dates[3]::VARCHAR, premium::VARCHAR]
)
SELECT policy_no, CAST(row_number() OVER w AS INTEGER) AS version, row_id, dates[1] AS valid_from, lead(dates[1]) OVER w AS valid_to,
  dates[2] AS policy_start_date, dates[3] AS policy_end_date, premium AS total_premium_payable
FROM opened WINDOW w AS (PARTITION BY policy_no ORDER BY dates[1], row_id)
