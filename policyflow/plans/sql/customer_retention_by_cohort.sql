-- Active customers per first-year cohort and later start year.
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
), firsts AS (
  SELECT customer_id, CAST(min(year(policy_start_date)) AS INTEGER) AS firstyearpolicy FROM cust GROUP BY 1
), flags AS (
  SELECT c.*, f.firstyearpolicy,
    CASE WHEN year(c.policy_start_date) = f.firstyearpolicy THEN CAST(f.firstyearpolicy AS VARCHAR) || '_' || c.customer_id ELSE '' END AS new_customer
  FROM cust c JOIN firsts f USING (customer_id)
), active AS (
  SELECT DISTINCT customer_id, firstyearpolicy, CAST(year(policy_start_date) AS INTEGER) AS start_year
  FROM flags WHERE policy_start_date IS NOT NULL AND firstyearpolicy IS NOT NULL
), sizes AS (
  SELECT firstyearpolicy, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY 1
)
SELECT a.firstyearpolicy, a.start_year, CAST(count(*) AS BIGINT) AS active_customers, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM active a JOIN sizes s USING (firstyearpolicy) GROUP BY 1, 2
