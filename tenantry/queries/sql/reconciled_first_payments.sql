-- uses: first_trial_and_payment, first_paid_changes, ledger_weeks, ledger_first_payments, report_accounts
WITH inferred AS (
  SELECT if(obs_start = '2026-07-25', 'funnel', 'recent') AS scope, company_code, paid_date, paid_vehicles AS vehicles
  FROM first_trial_and_payment WHERE paid_kind = 'conversion'
  UNION ALL SELECT 'all', company_code, snapshot_date, vehicles FROM first_paid_changes),
surviving AS (
  SELECT * FROM inferred WHERE NOT EXISTS (FROM ledger_weeks WHERE paid_date BETWEEN ledger_week AND ledger_week + 6))
SELECT *, 'snapshot' AS origin FROM surviving
UNION ALL
SELECT scope, company_code, paid_date, vehicles, 'ledger'
FROM (SELECT *, unnest(['funnel', 'recent', 'all']) AS scope FROM ledger_first_payments)
JOIN report_accounts USING (company_code)
ANTI JOIN surviving USING (scope, company_code)
WHERE NOT is_test AND (scope = 'all' OR paid_date - signup_date::DATE + 1 <= 90)
