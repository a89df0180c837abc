-- Base rows whose start or end date is missing or in no accepted layout.
WITH t AS (
  SELECT row_id, policy_start_date AS start_text, policy_end_date AS end_text,
    regexp_replace(policy_start_date, '^\s+|\s+$', '', 'g') AS s_txt,
    regexp_replace(policy_end_date, '^\s+|\s+$', '', 'g') AS e_txt
  FROM base_feed
), p AS (
  SELECT row_id, start_text, end_text,
    (CASE WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d')
         WHEN regexp_full_match(s_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(s_txt, 1, 4) <> '0000' THEN try_strptime(s_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(s_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(s_txt, 7, 4) <> '0000' THEN try_strptime(s_txt, '%m/%d/%Y') END) IS NOT NULL AS start_ok,
    (CASE WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d')
         WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(e_txt, 1, 4) <> '0000' THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(e_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(e_txt, 7, 4) <> '0000' THEN try_strptime(e_txt, '%m/%d/%Y') END) IS NOT NULL AS end_ok
  FROM t
)
SELECT row_id, start_text, end_text, start_ok, end_ok FROM p WHERE NOT start_ok OR NOT end_ok
