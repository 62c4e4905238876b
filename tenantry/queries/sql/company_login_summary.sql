-- uses: current_companies, current_users, admin_logins, app_logins
WITH console AS (
  SELECT company_seq, min(created_at) FILTER (is_success) AS admin_first_at,
    max(created_at) FILTER (is_success) AS admin_last_at, count(*) FILTER (is_success) AS admin_logins,
    count(*) FILTER (is_success AND created_at >= '2026-10-22') AS admin_logins_30d,
    count(DISTINCT admin_cid) FILTER (is_success) AS admin_accounts, count(*) FILTER (NOT is_success) AS admin_failures,
    last(is_success ORDER BY created_at, login_id) AS last_attempt_success,
    last(error_message ORDER BY created_at, login_id) FILTER (error_message IS NOT NULL) AS last_error
  FROM current_companies LEFT JOIN admin_logins USING (company_seq) GROUP BY 1),
app AS (
  SELECT c.company_seq, min(l.created_at) AS app_first_at, max(l.created_at) AS app_last_at,
    count(login_id) AS app_logins,
    count(*) FILTER (l.created_at >= '2026-10-22') AS app_logins_30d, count(DISTINCT l.user_uid) AS app_users,
    count(DISTINCT device_id) AS app_devices,
    last(app_version ORDER BY l.created_at, login_id) FILTER (app_version IS NOT NULL) AS app_version,
    count(*) FILTER (os_type = 'iOS') AS ios_logins, count(*) FILTER (os_type = 'Android') AS android_logins
  FROM current_companies c LEFT JOIN current_users u USING (company_seq) LEFT JOIN app_logins l
    ON l.user_uid = u.user_uid
  GROUP BY 1)
SELECT *, admin_logins > 0 AND app_logins = 0 AS is_admin_only,
  CASE WHEN admin_logins = 0 THEN false ELSE NOT last_attempt_success END AS is_blocked,
  (DATE '2026-11-21' - coalesce(greatest(admin_last_at, app_last_at)::DATE, DATE '1970-01-01'))::INT AS days_since_login
FROM console JOIN app USING (company_seq)
