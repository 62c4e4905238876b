-- uses: current_companies
SELECT company_seq, company_code, company_name, company_number, business_type, plan_level, enabled_state, signup_date,
  last_login_at, join_path, join_device, coalition_company, ga_client_id, invite_sms_count, setting_save_map_point,
  setting_privacy_mode, enabled_state = 'X' AS is_withdrawn, string_split(email, '@')[-1] AS email_domain,
  regexp_extract(address, '^[^ ]*( [^ ]*)?') AS address_region, updated_at, DATE '2026-11-21' AS dt
FROM current_companies WHERE updated_at >= '2026-11-01' AND updated_at < '2026-11-21'
