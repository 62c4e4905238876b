-- uses: recent_accounts
SELECT snapshot_date, company_code, plan_detail, is_paid, seats,
  CASE WHEN contract_type LIKE '%O%' THEN 'subscribe'
       WHEN contract_type LIKE '%X%' OR contract_type LIKE '%계좌%' THEN 'unsubscribe' END AS subscribe_status,
  CASE WHEN contract_period LIKE '%무료%' THEN 'trial' WHEN contract_period LIKE '%12%' THEN 'year'
       WHEN contract_period LIKE '%1%' THEN 'month' WHEN contract_type LIKE '%계좌%' THEN 'year'
       ELSE 'free' END AS contract_term,
  is_booking_date IS NOT NULL AND coalesce(is_trial_active, false) AS is_prepaid,
  is_withdrawn, manual_override, is_test
FROM recent_accounts
