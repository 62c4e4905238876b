-- uses: daily_account_changes, first_paid_changes
SELECT (snapshot_date::DATE - ((dayofweek(snapshot_date) + 3) % 7)::INT) AS week_start,
  count(f.vehicles) AS first_paid_accounts, coalesce(sum(f.vehicles), 0)::BIGINT AS first_paid_vehicles,
  count(DISTINCT company_code) FILTER (c.vehicle_delta > 0) AS growing_accounts,
  coalesce(sum(c.vehicle_delta) FILTER (c.vehicle_delta > 0), 0)::BIGINT AS vehicles_added,
  coalesce(-sum(c.vehicle_delta) FILTER (c.vehicle_delta < 0), 0)::BIGINT AS vehicles_removed
FROM daily_account_changes c LEFT JOIN first_paid_changes f USING (snapshot_date, company_code)
GROUP BY 1
