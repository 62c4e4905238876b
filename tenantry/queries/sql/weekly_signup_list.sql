-- uses: report_accounts, classify_signups, prior_account_detail
SELECT row_number() OVER (ORDER BY a.signup_date, company_code) AS list_position, company_code, company_name,
  a.signup_date,
  if(is_test, 'test', c.signup_class) AS signup_class, coalesce(codes, '') AS prior_codes,
  coalesce(vehicle_count, 0) AS vehicles, plan_detail,
  CASE WHEN left(signup_device, 3) IN ('AOS', 'iOS') THEN 'app' ELSE 'web' END AS signup_route
FROM report_accounts a
LEFT JOIN classify_signups c USING (company_code)
LEFT JOIN (
  SELECT company_code, string_agg(prior_code, ' ' ORDER BY prior_signup_date DESC, prior_code DESC) AS codes
  FROM prior_account_detail GROUP BY 1) USING (company_code)
WHERE a.signup_date::DATE BETWEEN '2026-11-12' AND '2026-11-18'
