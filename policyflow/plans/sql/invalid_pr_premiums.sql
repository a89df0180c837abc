-- PR rows whose net premium is missing, unreadable or not positive.
WITH v AS (
  SELECT row_id, net_premium AS raw_value,
    CASE WHEN regexp_full_match(regexp_replace(net_premium, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_replace(net_premium, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS parsed_value
  FROM pr_feed
)
SELECT * FROM v WHERE parsed_value IS NULL OR parsed_value <= 0
