-- One row per renewal chain: vehicle, owner, root policy, term count and span.
WITH h AS (
  SELECT *,
    lead(policy_start_date) OVER w AS next_start,
    lead(row_id) OVER w AS next_row_id,
    lag(policy_no) OVER w AS prev_policy_no,
    lag(policy_end_date) OVER w AS prev_end,
    lag(row_id) OVER w AS prev_row_id
  FROM policy_terms
  WINDOW w AS (PARTITION BY corrected_chassis_no, coalesce(corrected_name, '')
               ORDER BY policy_start_date ASC NULLS LAST, policy_end_date ASC NULLS LAST, row_id)
), g AS (
  SELECT *,
    CASE WHEN next_row_id IS NOT NULL THEN CAST(floor((epoch_us(next_start) - epoch_us(policy_end_date)) / 86400000000.0) AS INTEGER) END AS gap_to_next,
    CASE WHEN prev_row_id IS NOT NULL THEN CAST(floor((epoch_us(policy_start_date) - epoch_us(prev_end)) / 86400000000.0) AS INTEGER) END AS gap_from_prev
  FROM h
), s AS (
  SELECT *,
    coalesce(gap_from_prev BETWEEN 0 AND 5, false) AS linked,
    CASE WHEN gap_to_next BETWEEN 0 AND 5 THEN 1
         WHEN policy_end_date > TIMESTAMP '2024-06-30 00:00:00' THEN 2 ELSE 0 END AS renewed_flag
  FROM g
), c AS (
  SELECT *, sum(CASE WHEN linked THEN 0 ELSE 1 END) OVER (PARTITION BY corrected_chassis_no, coalesce(corrected_name, '')
      ORDER BY policy_start_date ASC NULLS LAST, policy_end_date ASC NULLS LAST, row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_no
  FROM s
), o AS (
  SELECT *,
    row_number() OVER (PARTITION BY corrected_chassis_no, coalesce(corrected_name, ''), chain_no
      ORDER BY policy_start_date ASC NULLS LAST, policy_end_date ASC NULLS LAST, row_id) AS pos,
    row_number() OVER (PARTITION BY corrected_chassis_no, coalesce(corrected_name, ''), chain_no
      ORDER BY policy_start_date DESC NULLS FIRST, policy_end_date DESC NULLS FIRST, row_id DESC) AS rpos,
    count(*) OVER (PARTITION BY corrected_chassis_no, coalesce(corrected_name, ''), chain_no) AS terms
  FROM c
), firsts AS (
  SELECT corrected_chassis_no, coalesce(corrected_name, '') AS owner, chain_no, row_id AS first_row_id,
    corrected_chassis_no AS chassis, corrected_name, policy_no AS initial_policy_no, terms, policy_start_date AS chain_start
  FROM o WHERE pos = 1
), lasts AS (
  SELECT corrected_chassis_no, coalesce(corrected_name, '') AS owner, chain_no, policy_end_date AS chain_end FROM o WHERE rpos = 1
)
SELECT first_row_id, chassis AS corrected_chassis_no, corrected_name, initial_policy_no, CAST(terms AS BIGINT) AS terms,
  chain_start, chain_end
FROM firsts JOIN lasts USING (corrected_chassis_no, owner, chain_no)
