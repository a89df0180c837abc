-- Reissued terms take the previous term's customer and name.
WITH ids AS (
  SELECT *, coalesce(corrected_name, '') || '_' || coalesce(cleaned_new_branch_name, '') AS customer_id_base
  FROM policy_terms
), ranked AS (
  SELECT *, CAST(1000000 + dense_rank() OVER (ORDER BY customer_id_base) AS VARCHAR) AS customer_id0 FROM ids
), inh AS (
  SELECT *,
    lag(policy_start_date) OVER v AS p_start, lag(policy_end_date) OVER v AS p_end,
    lag(customer_id0) OVER v AS p_cust, lag(corrected_name) OVER v AS p_name
  FROM ranked
  WINDOW v AS (PARTITION BY corrected_chassis_no ORDER BY policy_start_date ASC NULLS LAST,
               policy_end_date ASC NULLS LAST, corrected_name ASC NULLS LAST, row_id)
), inherited AS (
  SELECT * EXCLUDE (corrected_name, p_start, p_end, p_cust, p_name),
    CASE WHEN p_start = policy_start_date AND (p_end IS NULL OR policy_end_date IS NULL OR p_end <> policy_end_date)
         THEN p_cust ELSE customer_id0 END AS customer_id1,
    CASE WHEN p_start = policy_start_date AND (p_end IS NULL OR policy_end_date IS NULL OR p_end <> policy_end_date)
         THEN p_name ELSE corrected_name END AS corrected_name
  FROM inh
), cust AS (
  SELECT *, first_value(customer_id1) OVER (PARTITION BY corrected_chassis_no, coalesce(corrected_name, '')
      ORDER BY policy_start_date ASC NULLS LAST, policy_end_date ASC NULLS LAST, row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS customer_id
  FROM inherited
)
SELECT row_id, customer_id1 AS customer_id, corrected_name FROM inherited
