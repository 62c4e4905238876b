-- uses: account_lifecycle_dates, newest_accounts
SELECT week_start, count(*) AS accounts, count(first_paid_date) AS ever_paid, observed_days,
  CASE WHEN observed_days >= 14 THEN count(*) FILTER (days_to_paid BETWEEN 0 AND 14) END AS paid_14d,
  CASE WHEN observed_days >= 30 THEN count(*) FILTER (days_to_paid BETWEEN 0 AND 30) END AS paid_30d,
  paid_14d / accounts AS rate_14d, paid_30d / accounts AS rate_30d
FROM (
  SELECT *, (first_signup::DATE - ((dayofweek(first_signup) + 3) % 7)::INT) AS week_start,
    (max(snapshot_date) OVER () - (week_start + 6))::INT AS observed_days
  FROM account_lifecycle_dates JOIN newest_accounts USING (company_code))
WHERE first_signup IS NOT NULL AND NOT is_test
GROUP BY week_start, observed_days
