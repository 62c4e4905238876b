-- uses: daily_account_changes, ledger_first_payments, ledger_weeks, loaded_snapshots
WITH inferred AS (
  SELECT ledger_week AS week_start, company_code, snapshot_date, vehicles AS snapshot_vehicles
  FROM daily_account_changes JOIN ledger_weeks ON snapshot_date BETWEEN ledger_week AND ledger_week + 6
  WHERE change_type = 'new_paid'
  QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY ledger_week, company_code)),
booked AS (
  SELECT ledger_week AS week_start, company_code, paid_date AS ledger_date, vehicles AS ledger_vehicles, amount
  FROM ledger_first_payments JOIN ledger_weeks ON paid_date BETWEEN ledger_week AND ledger_week + 6)
SELECT week_start, company_code,
  if(snapshot_date IS NULL, 'ledger_only', if(ledger_date IS NULL, 'snapshot_only', 'both')) AS status,
  snapshot_date, snapshot_vehicles, ledger_date, ledger_vehicles, amount,
  (snapshot_date - ledger_date)::INT AS lag_days,
  EXISTS (FROM loaded_snapshots s WHERE feed = 'full' AND is_paid AND s.company_code = sides.company_code
    AND s.snapshot_date < least(sides.snapshot_date, ledger_date)) AS was_paid_before
FROM (FROM inferred FULL JOIN booked USING (week_start, company_code)) sides
