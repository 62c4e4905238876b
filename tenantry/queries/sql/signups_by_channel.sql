-- uses: newest_accounts, dedup_latest_accounts, signup_attribution, account_lifecycle_dates
SELECT strftime(n.signup_date, '%Y-%m') AS signup_month, coalesce(signup_channel, 'unknown') AS signup_channel,
  coalesce(signup_source, 'unknown') AS signup_source, count(*) AS signups, count(*) FILTER (is_withdrawn) AS withdrawn,
  count(first_trip_date_start) AS activated, count(*) FILTER (is_paid) AS paying, count(first_paid_date) AS ever_paid,
  coalesce(sum(seats) FILTER (is_paid), 0)::BIGINT AS paid_seats, ever_paid / signups AS conversion_rate,
  sum(days_to_paid)::DOUBLE / count(days_to_paid) AS avg_days_to_paid
FROM newest_accounts n
JOIN dedup_latest_accounts USING (company_code)
JOIN signup_attribution USING (company_code)
JOIN account_lifecycle_dates USING (company_code)
WHERE n.signup_date IS NOT NULL AND NOT is_test AND NOT is_excluded
GROUP BY 1, 2, 3
