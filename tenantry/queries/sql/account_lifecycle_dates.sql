-- uses: recent_accounts, newest_accounts
SELECT company_code, first_signup, strftime(first_signup, '%Y-%m') AS signup_month, first_app_login_date,
  first_paid_date, churn_date, snapshot_date AS last_seen_date,
  (first_app_login_date - first_signup::DATE)::INT AS days_to_app_login,
  (first_paid_date - first_signup::DATE)::INT AS days_to_paid,
  (churn_date - signup_date::DATE)::INT AS days_to_churn,
  CASE WHEN churn_date IS NOT NULL
    THEN first_trip_date_start IS NULL OR churn_date < first_trip_date_start::DATE END AS churn_before_activation
FROM newest_accounts
JOIN (
  SELECT company_code, min(signup_date) AS first_signup,
    min(snapshot_date) FILTER (has_app_login) AS first_app_login_date,
    min(snapshot_date) FILTER (is_paid) AS first_paid_date,
    min(snapshot_date) FILTER (is_churned <> 0) AS churn_date
  FROM recent_accounts GROUP BY ALL) USING (company_code)
