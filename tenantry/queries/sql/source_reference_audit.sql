-- uses: current_companies, current_pay_states, current_users, current_setups, current_trips, current_payments
WITH logins AS (
  FROM (SELECT *, first_value(updated_at) OVER (PARTITION BY feed, login_id ORDER BY dt) AS first_version
    FROM login_feed)
  QUALIFY row_number() OVER (PARTITION BY feed, login_id
    ORDER BY CASE WHEN feed = 'login_admin' AND first_version IS NOT NULL THEN updated_at END DESC NULLS LAST, dt) = 1),
declared(table_name, column_name, target) AS (
  SELECT unnest(['company_pay_state', 'user', 'purpose', 'department', 'trip', 'login_admin', 'payment',
    'pay_schedule']), 'company_seq', 'company'
  UNION ALL SELECT unnest(['trip', 'login_admin', 'login_app']), 'user_uid', 'user'
  UNION ALL SELECT unnest(['user', 'trip']), 'department_seq', 'department'
  UNION ALL SELECT 'department', 'parent_department_seq', 'department'),
pointers(table_name, column_name, id, value) AS (
  SELECT 'company_pay_state', 'company_seq', pay_state_id, company_seq::VARCHAR FROM current_pay_states
  UNION ALL SELECT 'user', 'company_seq', user_id, company_seq FROM current_users
  UNION ALL SELECT 'user', 'department_seq', user_id, department_seq FROM current_users
  UNION ALL SELECT feed, 'company_seq', setup_id, company_seq FROM current_setups
  UNION ALL SELECT feed, 'parent_department_seq', setup_id, parent_department_seq FROM current_setups
  UNION ALL SELECT feed, 'company_seq', trip_id, company_seq FROM current_trips
  UNION ALL SELECT feed, 'user_uid', trip_id, user_uid FROM current_trips
  UNION ALL SELECT feed, 'department_seq', trip_id, department_seq FROM current_trips
  UNION ALL SELECT feed, 'company_seq', login_id, company_seq FROM logins
  UNION ALL SELECT feed, 'user_uid', login_id, user_uid FROM logins
  UNION ALL SELECT feed, 'company_seq', payment_id, company_seq FROM current_payments),
targets(target, value, holders) AS (
  SELECT 'company', company_seq::VARCHAR, 1 FROM current_companies
  UNION ALL SELECT 'user', user_uid, count(*) FROM current_users GROUP BY user_uid
  UNION ALL SELECT feed, setup_id, 1 FROM current_setups WHERE feed = 'department')
SELECT table_name, column_name, count(id) AS total_rows, count(id) - count(value) AS null_rows,
  count(holders) AS matched_rows, count(value) - count(holders) AS orphan_rows,
  count(DISTINCT value) FILTER (holders IS NULL) AS orphan_values, count(*) FILTER (holders > 1) AS ambiguous_rows
FROM declared LEFT JOIN pointers USING (table_name, column_name) LEFT JOIN targets USING (target, value)
GROUP BY ALL
