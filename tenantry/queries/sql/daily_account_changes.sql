-- uses: full_accounts
SELECT a.snapshot_date, a.company_code, if(p.is_paid, 'vehicles', 'new_paid') AS change_type,
  coalesce(a.vehicle_count, 0) AS vehicles, if(p.is_paid, vehicles - coalesce(p.vehicle_count, 0), 0) AS vehicle_delta
FROM full_accounts a JOIN full_accounts p ON p.company_code = a.company_code AND p.snapshot_date = a.snapshot_date - 1
WHERE p.snapshot_date >= '2026-09-15' AND a.snapshot_date <= '2026-11-18' AND NOT a.is_test AND a.is_paid
  AND (NOT p.is_paid OR vehicle_delta <> 0)
