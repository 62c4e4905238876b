-- The usage policy on the trend date and on the report date, by pairing accounts.
-- uses: full_accounts
WITH accounts AS (
  SELECT * FROM full_accounts
  WHERE snapshot_date IN ('2026-10-15', '2026-11-18') AND NOT is_test AND signup_date IS NOT NULL)
SELECT a.snapshot_date, a.company_code, a.company_key, a.signup_date, count(p.company_code) AS prior_accounts,
  CASE WHEN prior_accounts = 0 THEN 'new' WHEN min(p.first_trip_date_start) < a.signup_date THEN 'returning'
       ELSE 'duplicate' END AS signup_class
FROM accounts a
LEFT JOIN accounts p ON p.snapshot_date = a.snapshot_date AND p.company_key = a.company_key
  AND p.signup_date < a.signup_date
GROUP BY 1, 2, 3, 4
