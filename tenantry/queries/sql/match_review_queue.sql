-- uses: placed_accounts
SELECT a.company_code, p.company_code AS prior_code, a.name_norm, a.signup_date, p.signup_date AS prior_signup_date,
  a.number_norm IS NOT NULL AS has_number, p.number_norm IS NOT NULL AS prior_has_number
FROM placed_accounts a JOIN placed_accounts p ON p.name_norm = a.name_norm AND p.signup_date < a.signup_date
WHERE a.signup_date::DATE BETWEEN '2026-11-05' AND '2026-11-18' AND a.name_norm <> '' AND p.company_id <> a.company_id
  AND (a.number_norm IS NULL OR p.number_norm IS NULL)
  AND NOT EXISTS (FROM account_rulings r WHERE r.company_code = a.company_code AND r.prior_code = p.company_code)
  AND NOT EXISTS (FROM account_rulings r WHERE r.company_code = p.company_code AND r.prior_code = a.company_code)
