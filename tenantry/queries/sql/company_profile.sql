-- uses: current_companies, current_pay_states, name_forms
SELECT company_seq, company_code, company_name, name_norm,
  nullif(regexp_replace(company_number, '[^0-9]', '', 'g'), '') AS number_norm, business_type, plan_level,
  CASE plan_level WHEN 1 THEN 'free' WHEN 2 THEN 'plus' WHEN 3 THEN 'premium' END AS plan_name,
  enabled_state, enabled_state = 'X' AS is_withdrawn,
  coalesce(contains(company_code, '테스트') OR is_test_name, false) AS is_test,
  signup_date, license_count, pay_method, is_auto_pay, pay_cycle, contract_begin_date, contract_end_date,
  is_trial_active, trial_end_date, trial_cancel_date,
    (contract_end_date - DATE '2026-11-21')::INT AS days_to_contract_end,
  trial_cancel_date IS NOT NULL AS has_cancelled_trial, setting_save_map_point, setting_privacy_mode,
  setting_save_map_point = 'X' OR setting_privacy_mode <> 'none' AS has_restricted_logging
FROM current_companies
LEFT JOIN name_forms USING (company_name)
LEFT JOIN (FROM current_pay_states QUALIFY pay_state_id = max(pay_state_id) OVER (PARTITION BY company_seq))
  USING (company_seq)
