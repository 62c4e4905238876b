-- uses: company_profile, company_login_summary
SELECT enabled_state, count(*) AS companies, count(*) FILTER (app_users = 0) AS no_app_user,
  count(*) FILTER (admin_logins + app_logins = 0) AS never_logged_in,
  sign(sum(idle)) * ((2 * abs(sum(idle)) + count(idle)) // nullif(2 * count(idle), 0)) / 1 AS avg_days_since_login,
  count(*) FILTER (days_to_contract_end < 0) AS contract_expired, count(*) FILTER (is_auto_pay) AS auto_pay_on
FROM company_profile JOIN (SELECT *, days_since_login AS idle FROM company_login_summary) USING (company_seq)
GROUP BY 1
