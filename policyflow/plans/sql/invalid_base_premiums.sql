-- Base rows whose total premium payable is missing, unreadable or not positive.
WITH p AS (
  SELECT row_id, total_premium_payable AS raw_value,
    regexp_replace(total_premium_payable, '^\s+|\s+$', '', 'g') AS t
  FROM base_feed
), v AS (
  SELECT row_id, raw_value, CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?') THEN CAST(t AS DOUBLE) END AS parsed_value FROM p
)
SELECT row_id, raw_value, parsed_value FROM v WHERE parsed_value IS NULL OR parsed_value <= 0
