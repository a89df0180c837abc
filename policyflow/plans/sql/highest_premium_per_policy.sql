-- Per policy number as given, the row with the highest readable positive premium.
WITH p AS (
  SELECT policy_no, row_id,
    CASE WHEN regexp_full_match(regexp_replace(total_premium_payable, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_replace(total_premium_payable, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS premium
  FROM base_feed
), r AS (
  SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY premium DESC, row_id) AS rn,
    count(*) OVER (PARTITION BY policy_no) AS rows_in_group
  FROM p WHERE premium > 0
)
SELECT policy_no, row_id, premium, CAST(rows_in_group AS BIGINT) AS rows_in_group FROM r WHERE rn = 1
