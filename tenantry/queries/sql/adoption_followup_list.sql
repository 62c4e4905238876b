-- uses: adoption_stages, company_profile, company_milestones, company_user_summary, company_login_summary
SELECT company_seq, company_code, company_name, plan_name, license_count, is_auto_pay, contract_end_date,
  days_to_contract_end, has_restricted_logging, stage, days_stuck, is_stalled, invited_but_no_trip, last_trip_date,
  first_payment_date, users_pending, seat_fill_rate, is_blocked, departments > 0 AS has_department
FROM adoption_stages
JOIN company_profile USING (company_seq)
JOIN company_milestones USING (company_seq)
JOIN company_user_summary USING (company_seq)
JOIN company_login_summary USING (company_seq)
WHERE NOT has_expanded AND NOT is_single_seat AND is_test IS NOT TRUE AND is_withdrawn IS NOT TRUE
