-- Customers per rounded tenure at their latest start year.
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
), yearly AS (
  SELECT customer_id, CAST(year(policy_start_date) AS INTEGER) AS start_year,
    min(policy_start_date) AS first_start, max(policy_end_date) AS last_end
  FROM cust WHERE policy_start_date IS NOT NULL AND policy_end_date IS NOT NULL
  GROUP BY 1, 2
), yt AS (
  SELECT *, CAST(12 * (year(last_end) - year(first_start)) + (month(last_end) - month(first_start)) AS INTEGER) AS yearly_tenure_months
  FROM yearly
), cum AS (
  SELECT *, CAST(sum(yearly_tenure_months) OVER (PARTITION BY customer_id ORDER BY start_year
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_tenure_months
  FROM yt
), cov AS (
  SELECT customer_id, start_year, first_start, last_end, yearly_tenure_months, cumulative_tenure_months,
    cumulative_tenure_months / 12.0 AS tenure_decimal,
    CAST(round_even(cumulative_tenure_months / 12.0, 0) AS DOUBLE) AS customer_tenure
  FROM cum
), latest AS (
  SELECT customer_id, arg_max(customer_tenure, start_year) AS customer_tenure FROM cov GROUP BY 1
)
SELECT customer_tenure, CAST(count(*) AS BIGINT) AS customers FROM latest GROUP BY 1
