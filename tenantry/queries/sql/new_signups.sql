-- New signups with their week and their vehicles in the 90-day feed on the report date.
-- uses: classify_signups, recent_accounts
SELECT c.*, (c.signup_date::DATE - ((dayofweek(c.signup_date) + 3) % 7)::INT) AS week_start,
  r.vehicle_count AS recent_vehicles
FROM classify_signups c LEFT JOIN recent_accounts r ON r.company_code = c.company_code
  AND r.snapshot_date = '2026-11-18'
WHERE signup_class = 'new'
