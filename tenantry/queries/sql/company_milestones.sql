-- uses: current_companies, current_users, countable_trips, admin_logins, app_logins, payment_events
SELECT company_seq, admin_login_date, admin_trip_date, member_invite_date, member_login_date, member_trip_date,
  last_trip_date, first_payment_date, coalesce(admin_trips, 0) AS admin_trips,
    coalesce(member_trips, 0) AS member_trips,
  coalesce(members_driving, 0) AS members_driving, coalesce(members_logged_in, 0) AS members_logged_in
FROM current_companies
LEFT JOIN (SELECT company_seq, min(created_at)::DATE AS admin_login_date FROM admin_logins WHERE is_success GROUP BY 1)
  USING (company_seq)
LEFT JOIN (
  SELECT company_seq, min(trip_date) AS admin_trip_date, count(*) AS admin_trips
  FROM countable_trips WHERE is_admin_created GROUP BY 1) USING (company_seq)
LEFT JOIN (
  SELECT company_seq, min(trip_date) AS member_trip_date, count(*) AS member_trips,
    count(DISTINCT user_uid) AS members_driving
  FROM countable_trips WHERE NOT is_admin_created GROUP BY 1) USING (company_seq)
LEFT JOIN (SELECT company_seq, max(trip_date) AS last_trip_date FROM countable_trips GROUP BY 1) USING (company_seq)
LEFT JOIN (
  SELECT u.company_seq, min(u.created_at)::DATE AS member_invite_date, min(l.created_at)::DATE AS member_login_date,
    count(DISTINCT l.user_uid) AS members_logged_in
  FROM current_users u LEFT JOIN app_logins l ON l.user_uid = u.user_uid
  WHERE u.user_uid IS NOT NULL AND role_seq IS DISTINCT FROM 0 GROUP BY 1) USING (company_seq)
LEFT JOIN (
  SELECT company_seq, min(event_date) AS first_payment_date
  FROM payment_events WHERE feed = 'payment' AND result = 'success' GROUP BY 1) USING (company_seq)
