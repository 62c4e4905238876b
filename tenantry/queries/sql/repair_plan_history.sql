-- uses: loaded_snapshots, report_accounts
SELECT snapshot_date, company_code, snapshot_date BETWEEN '2026-06-30' AND '2026-07-21' AS is_estimated,
  CASE WHEN NOT is_estimated THEN coalesce(is_trial_active, false) END AS in_trial,
  coalesce(CASE WHEN is_estimated THEN written_plan = 'PLUS' OR (written_plan = 'PREMIUM' AND (bank OR age >= 15))
    ELSE written_plan IN ('PLUS', 'PREMIUM') AND NOT in_trial END, false) AS is_paid,
  coalesce(bank AND age <= 2, false) AS instant_bank, coalesce(vehicle_count, 0) AS vehicles
FROM (
  SELECT *, upper(pricing_plan) AS written_plan, snapshot_date - signup_date::DATE + 1 AS age,
    contract_type LIKE '계좌%' AS bank
  FROM loaded_snapshots WHERE feed = 'recent')
WHERE snapshot_date BETWEEN '2026-01-26' AND '2026-11-18' AND snapshot_date <> '2026-07-29'
  AND company_code NOT IN (SELECT company_code FROM report_accounts WHERE is_test)
