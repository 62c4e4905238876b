-- uses: company_profile, company_user_summary, current_users, countable_trips, admin_logins, app_logins, payment_events
SELECT DATE '2026-11-20' AS snapshot_date, c.company_seq, company_code, company_name, name_norm, number_norm,
  business_type,
  plan_level, plan_name, enabled_state, is_withdrawn, is_test, license_count, pay_method, is_auto_pay, pay_cycle,
  contract_begin_date, contract_end_date, days_to_contract_end + 1 AS days_to_contract_end, is_trial_active,
  trial_end_date, trial_cancel_date, setting_save_map_point, setting_privacy_mode, has_restricted_logging,
  users_total, users_active, users_pending, users_withdrawn, admins, members_active, departments,
  trips.*, admin_login_count_total, app_login_count_total, admin_first_login_date, admin_last_login_date,
  app_first_login_date, app_last_login_date, payments.*
FROM company_profile c JOIN company_user_summary USING (company_seq),
  (SELECT count(*) AS trip_count_total, coalesce(sum(distance), 0)::BIGINT AS trip_distance_total,
     count(*) FILTER (is_admin_created) AS admin_trip_count_total,
     count(*) FILTER (NOT is_admin_created) AS member_trip_count_total,
     min(trip_date) AS first_trip_date, max(trip_date) AS last_trip_date
   FROM countable_trips t WHERE t.company_seq = c.company_seq AND trip_date <= '2026-11-20') trips,
  (SELECT count(*) AS admin_login_count_total, min(created_at)::DATE AS admin_first_login_date,
     max(created_at)::DATE AS admin_last_login_date
   FROM admin_logins l WHERE l.company_seq = c.company_seq AND is_success AND created_at::DATE <= '2026-11-20'),
  (SELECT count(*) AS app_login_count_total, min(l.created_at)::DATE AS app_first_login_date,
     max(l.created_at)::DATE AS app_last_login_date
   FROM app_logins l JOIN current_users u USING (user_uid)
   WHERE u.company_seq = c.company_seq AND l.created_at::DATE <= '2026-11-20'),
  (SELECT count(*) AS payment_count_total, coalesce(sum(net_amount), 0)::BIGINT AS payment_amount_total,
     min(event_date) AS first_payment_date, max(event_date) AS last_payment_date
   FROM payment_events p
   WHERE p.company_seq = c.company_seq AND feed = 'payment' AND result = 'success'
     AND event_date <= '2026-11-20') payments
