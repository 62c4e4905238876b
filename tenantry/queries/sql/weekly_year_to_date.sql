-- uses: new_signups, first_trial_and_payment, reconciled_first_payments, weekly_expansion, ledger_weeks
SELECT w.week_start, new_accounts, new_vehicles,
  CASE WHEN w.week_start >= '2026-01-29' THEN recent_accounts END AS recent_paid_accounts,
  CASE WHEN w.week_start >= '2026-01-29' THEN coalesce(recent_fleet, 0)::BIGINT END AS recent_paid_vehicles,
  CASE WHEN w.week_start >= '2026-01-29' THEN bundled END AS bundled_accounts,
  CASE WHEN w.week_start >= '2026-09-17' THEN all_accounts END AS all_paid_accounts,
  CASE WHEN w.week_start >= '2026-09-17' THEN coalesce(all_fleet, 0)::BIGINT END AS all_paid_vehicles,
  CASE WHEN w.week_start >= '2026-09-17' THEN coalesce(e.growing_accounts, 0) END AS growing_accounts,
  CASE WHEN w.week_start >= '2026-09-17' THEN coalesce(e.vehicles_added, 0) END AS vehicles_added,
  CASE WHEN w.week_start >= '2026-09-17' THEN coalesce(e.vehicles_removed, 0) END AS vehicles_removed,
  w.week_start IN (FROM ledger_weeks) AS is_ledger_week, w.week_start < '2026-09-10' AS state_substituted,
  w.week_start BETWEEN '2026-06-25' AND '2026-07-23' AS is_estimated
FROM (SELECT generate_series::DATE AS week_start
  FROM generate_series(DATE '2026-01-01', DATE '2026-11-12', INTERVAL 7 DAY)) w
LEFT JOIN weekly_expansion e ON e.week_start = w.week_start,
  (SELECT count(*) AS new_accounts, coalesce(sum(vehicles), 0)::BIGINT AS new_vehicles
   FROM new_signups n WHERE n.week_start = w.week_start),
  (SELECT count(*) FILTER (scope = 'recent') AS recent_accounts, sum(vehicles)
    FILTER (scope = 'recent') AS recent_fleet,
     count(*) FILTER (scope = 'all') AS all_accounts, sum(vehicles) FILTER (scope = 'all') AS all_fleet
   FROM reconciled_first_payments WHERE paid_date BETWEEN w.week_start AND w.week_start + 6),
  (SELECT count(*) AS bundled FROM first_trial_and_payment
   WHERE obs_start = '2026-01-26' AND paid_kind = 'bundled' AND paid_date BETWEEN w.week_start AND w.week_start + 6)
