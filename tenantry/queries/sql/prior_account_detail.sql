-- uses: placed_accounts, full_accounts
WITH pairs AS (
  SELECT a.company_code, a.signup_date AS signed_up, p.company_code AS prior_code, p.signup_date AS prior_signup_date,
    greatest(a.signup_date::DATE - 1, DATE '2026-09-15') AS state_date
  FROM placed_accounts a JOIN placed_accounts p ON p.company_id = a.company_id AND p.signup_date < a.signup_date
  WHERE a.signup_date::DATE BETWEEN '2026-01-01' AND '2026-11-18')
SELECT pairs.company_code, prior_code, prior_signup_date, state_date, coalesce(is_paid, false) AS was_paid,
  coalesce(trip_count_total, 0) AS prior_trips,
  (signed_up::DATE - list_max(list_filter([prior_signup_date, last_trip_date_start, pc_last_login_date],
    lambda moment: moment < signed_up))::DATE)::INT AS gap_days
FROM pairs LEFT JOIN full_accounts s ON s.company_code = prior_code AND s.snapshot_date = state_date
