-- uses: full_accounts
WITH days AS (SELECT * FROM full_accounts WHERE snapshot_date BETWEEN '2026-11-11' AND '2026-11-18')
SELECT a.snapshot_date, a.company_code, a.plan_detail, p.snapshot_date AS previous_date,
  coalesce(p.plan_detail, 'none') AS previous_plan, a.license_type AS license_count, a.vehicle_count,
  (a.snapshot_date - a.signup_date::DATE)::INT AS days_since_signup, a.is_test
FROM days a ASOF LEFT JOIN days p ON p.company_code = a.company_code AND a.snapshot_date > p.snapshot_date
WHERE a.is_paid AND a.snapshot_date >= '2026-11-12' AND NOT coalesce(p.is_paid, false)
