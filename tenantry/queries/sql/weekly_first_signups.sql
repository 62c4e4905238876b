-- uses: newest_accounts
SELECT (first_day::DATE - ((dayofweek(first_day) + 3) % 7)::INT) AS week_start, week_start + 6 AS week_end,
  count(*) AS new_companies
FROM (
  SELECT min(signup_date)::DATE AS first_day FROM newest_accounts
  WHERE NOT is_test AND signup_date IS NOT NULL
  GROUP BY CASE WHEN name_norm <> '' THEN name_norm ELSE company_code END)
WHERE first_day BETWEEN '2026-01-01' AND '2026-09-16'
GROUP BY 1
