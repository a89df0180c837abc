-- Tax at 18% and the total payable for every readable positive PR net premium.
WITH v AS (
  SELECT row_id,
    CASE WHEN regexp_full_match(regexp_replace(net_premium, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_replace(net_premium, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS net_premium
  FROM pr_feed
)
SELECT row_id, net_premium, net_premium * 0.18 AS gst, net_premium + net_premium * 0.18 AS total_premium_payable
FROM v WHERE net_premium > 0
