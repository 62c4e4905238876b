-- uses: full_accounts, dedup_by_company_key
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS accounts, count(*) - count(waited) AS without_trip,
  count(*) FILTER (waited < 0) AS trip_before_signup, count(*) FILTER (waited >= 0) AS with_trip,
  median(waited) FILTER (waited >= 0) AS median_days, count(*) FILTER (observed >= 30) AS observed_30d,
  count(*) FILTER (observed >= 30 AND waited BETWEEN 0 AND 30) AS reached_30d,
  reached_30d / nullif(observed_30d, 0) AS rate_30d
FROM (
  SELECT signup_date, first_trip_date_start::DATE - signup_date::DATE AS waited,
    snapshot_date - signup_date::DATE AS observed
  FROM full_accounts JOIN dedup_by_company_key USING (snapshot_date, company_code)
  WHERE snapshot_date = '2026-11-20' AND signup_date IS NOT NULL AND is_excluded IS NOT TRUE)
GROUP BY 1
