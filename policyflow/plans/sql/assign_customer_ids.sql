-- Customer numbers from 1000001 in binary order of owner_branch.
WITH ids AS (
  SELECT row_id, coalesce(corrected_name, '') || '_' || coalesce(cleaned_new_branch_name, '') AS customer_id_base
  FROM policy_terms
)
SELECT row_id, customer_id_base,
  CAST(1000000 + dense_rank() OVER (ORDER BY customer_id_base) AS VARCHAR) AS customer_id
FROM ids
