-- Policy periods sent in both feeds, with the row count in each.
WITH b AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(regexp_replace(policy_no, '\s', '', 'g'), '^''+', ''), '[0-9]+')
              THEN regexp_replace(regexp_replace(policy_no, '\s', '', 'g'), '^''+', '') END AS pol,
    regexp_replace(policy_start_date, '^\s+|\s+$', '', 'g') AS s_txt,
    regexp_replace(policy_end_date, '^\s+|\s+$', '', 'g') AS e_txt
  FROM base_feed
), p AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(regexp_replace(policy_number, '\s', '', 'g'), '^''+', ''), '[0-9]+')
              THEN regexp_replace(regexp_replace(policy_number, '\s', '', 'g'), '^''+', '') END AS pol,
    regexp_replace(policy_start_date, '^\s+|\s+$', '', 'g') AS s_txt,
    regexp_replace(policy_end_date, '^\s+|\s+$', '', 'g') AS e_txt
  FROM pr_feed
), bp AS (
  SELECT pol, CASE WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d')
         WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(s_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(s_txt, 7, 4) <> '0000' THEN try_strptime(s_txt, '%m/%d/%Y') END AS st, CASE WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d')
         WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(e_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(e_txt, 7, 4) <> '0000' THEN try_strptime(e_txt, '%m/%d/%Y') END AS et FROM b
), pp AS (
  SELECT pol, CASE WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d')
         WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(s_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(s_txt, 7, 4) <> '0000' THEN try_strptime(s_txt, '%m/%d/%Y') END AS st, CASE WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d')
         WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(e_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(e_txt, 7, 4) <> '0000' THEN try_strptime(e_txt, '%m/%d/%Y') END AS et FROM p
), bc AS (
  SELECT pol, st, et, count(*) AS n FROM bp WHERE pol IS NOT NULL AND st IS NOT NULL AND et IS NOT NULL GROUP BY ALL
), pc AS (
  SELECT pol, st, et, count(*) AS n FROM pp WHERE pol IS NOT NULL AND st IS NOT NULL AND et IS NOT NULL GROUP BY ALL
)
SELECT bc.pol AS policy_no, bc.st AS policy_start_date, bc.et AS policy_end_date,
  CAST(bc.n AS BIGINT) AS base_rows, CAST(pc.n AS BIGINT) AS pr_rows
FROM bc JOIN pc ON bc.pol = pc.pol AND bc.st = pc.st AND bc.et = pc.et
