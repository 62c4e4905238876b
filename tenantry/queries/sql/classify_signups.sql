-- uses: placed_accounts, prior_account_detail
SELECT company_code, signup_date, coalesce(vehicle_count, 0) AS vehicles, count(prior_code) AS prior_accounts,
  coalesce(bool_or(was_paid), false) AS any_prior_paid, min(gap_days) AS min_gap_days,
  CASE WHEN prior_accounts = 0 THEN 'new' WHEN any_prior_paid OR min_gap_days < 30 THEN 'duplicate'
       ELSE 'returning' END AS signup_class
FROM placed_accounts LEFT JOIN prior_account_detail USING (company_code)
WHERE signup_date::DATE BETWEEN '2026-01-01' AND '2026-11-18'
GROUP BY 1, 2, 3
