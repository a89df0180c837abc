-- PR rows whose policy number is not a clean digit string.
SELECT row_id, policy_number AS raw_policy_number FROM pr_feed
WHERE policy_number IS NULL
   OR NOT regexp_full_match(regexp_replace(regexp_replace(policy_number, '\s', '', 'g'), '^''+', ''), '[0-9]+')
