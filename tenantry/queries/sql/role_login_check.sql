-- uses: current_users, admin_logins
SELECT role_seq, count(*) AS users, count(DISTINCT company_seq) AS companies,
  count(*) FILTER (enabled_state = 'Y') AS active_users, count(*) FILTER (got_in) AS with_admin_login,
  ((2000 * with_admin_login + users) // nullif(2 * users, 0)) / 10 AS admin_login_pct
FROM (SELECT *, user_uid IN (SELECT user_uid FROM admin_logins WHERE is_success) AS got_in FROM current_users)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 30
