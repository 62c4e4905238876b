-- uses: new_signups, reconciled_first_payments
SELECT week_start, count(company_code) AS accounts, coalesce(sum(recent_vehicles), 0)::BIGINT AS vehicles,
  CASE WHEN week_start + 6 + 7 <= '2026-11-18' THEN count(*) FILTER (lag <= 7) END AS paid_7d,
  CASE WHEN paid_7d IS NOT NULL THEN coalesce(sum(paid_vehicles) FILTER (lag <= 7), 0)::BIGINT END AS vehicles_7d,
  CASE WHEN week_start + 6 + 14 <= '2026-11-18' THEN count(*) FILTER (lag <= 14) END AS paid_14d,
  CASE WHEN paid_14d IS NOT NULL THEN coalesce(sum(paid_vehicles) FILTER (lag <= 14), 0)::BIGINT END AS vehicles_14d,
  CASE WHEN week_start + 6 + 28 <= '2026-11-18' THEN count(*) FILTER (lag <= 28) END AS paid_28d,
  CASE WHEN paid_28d IS NOT NULL THEN coalesce(sum(paid_vehicles) FILTER (lag <= 28), 0)::BIGINT END AS vehicles_28d,
  CASE WHEN week_start + 6 + 56 <= '2026-11-18' THEN count(*) FILTER (lag <= 56) END AS paid_56d,
  CASE WHEN paid_56d IS NOT NULL THEN coalesce(sum(paid_vehicles) FILTER (lag <= 56), 0)::BIGINT END AS vehicles_56d,
  count(lag) AS paid_total, quantile_cont(lag, 0.5)::DOUBLE AS median_lag_days
FROM (SELECT generate_series::DATE AS week_start
  FROM generate_series(DATE '2026-08-27', DATE '2026-11-12', INTERVAL 7 DAY))
LEFT JOIN (
  SELECT n.*, paid_date - signup_date::DATE AS lag, p.vehicles AS paid_vehicles
  FROM new_signups n
  LEFT JOIN reconciled_first_payments p ON p.company_code = n.company_code AND scope = 'funnel'
    AND paid_date >= signup_date::DATE
) USING (week_start)
GROUP BY week_start
