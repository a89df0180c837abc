-- Calendar months and rounded years of each term, with start and end year.
SELECT row_id,
  CAST(12 * (year(policy_end_date) - year(policy_start_date)) + (month(policy_end_date) - month(policy_start_date)) AS INTEGER) AS policy_tenure_month,
  CAST(round_even((12 * (year(policy_end_date) - year(policy_start_date)) + (month(policy_end_date) - month(policy_start_date))) / 12.0, 0) AS DOUBLE) AS policy_tenure,
  CAST(year(policy_start_date) AS INTEGER) AS start_year,
  CAST(year(policy_end_date) AS INTEGER) AS end_year
FROM policy_terms
