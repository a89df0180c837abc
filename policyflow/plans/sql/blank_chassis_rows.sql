-- Rows of either feed whose chassis is missing or has no letter or digit.
SELECT 'base' AS feed, row_id, chassis_no AS raw_chassis FROM base_feed
WHERE chassis_no IS NULL OR regexp_replace(chassis_no, '[^A-Za-z0-9]', '', 'g') = ''
UNION ALL
SELECT 'pr' AS feed, row_id, chassis_number AS raw_chassis FROM pr_feed
WHERE chassis_number IS NULL OR regexp_replace(chassis_number, '[^A-Za-z0-9]', '', 'g') = ''
