-- uses: full_accounts
SELECT snapshot_date, company_code, number_norm, name_norm, is_generic, is_test, company_key, key_source, plan_detail,
  seats
FROM full_accounts
