-- uses: placed_accounts, classify_signups, prior_account_detail
WITH repeats AS (FROM classify_signups WHERE signup_class <> 'new' AND signup_date >= '2026-11-12')
SELECT company_id, company_code, company_name, a.signup_date, plan_detail, trip_count_total,
  coalesce(signup_class, 'prior') AS role, any_prior_paid, min_gap_days
FROM placed_accounts a LEFT JOIN repeats USING (company_code)
WHERE signup_class IS NOT NULL
  OR company_code IN (SELECT prior_code FROM prior_account_detail JOIN repeats USING (company_code))
