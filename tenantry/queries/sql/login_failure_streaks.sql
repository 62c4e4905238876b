-- Each failure looks up the successes before and after it; those with the same ones are a streak.
-- uses: admin_logins, company_profile
WITH attempts AS (
  SELECT *,
    lag(if(is_success, login_id, NULL) IGNORE NULLS) OVER in_order AS success_before,
    lag(if(is_success, created_at, NULL) IGNORE NULLS) OVER in_order AS last_success_at,
    lead(if(is_success, created_at, NULL) IGNORE NULLS) OVER in_order AS recovered_at
  FROM admin_logins WHERE is_success IS NOT NULL
  WINDOW in_order AS (PARTITION BY company_seq ORDER BY created_at, login_id))
SELECT company_seq, first(login_id ORDER BY created_at, login_id) AS first_login_id,
  min(created_at) AS first_failure_at, max(created_at) AS last_failure_at, count(*) AS failures,
  last(error_message ORDER BY created_at, login_id) FILTER (error_message IS NOT NULL) AS last_error,
  last_success_at, recovered_at, is_withdrawn
FROM attempts JOIN company_profile USING (company_seq)
WHERE NOT is_success
GROUP BY company_seq, success_before, last_success_at, recovered_at, is_withdrawn
HAVING failures >= 2
