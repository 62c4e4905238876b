-- uses: current_companies, company_user_summary, newest_accounts
SELECT company_seq, company_code, users_total, users_active, users_pending, users_withdrawn,
  user_count AS snapshot_users,
  users_total - user_count AS diff_total, users_active - user_count AS diff_active
FROM current_companies JOIN company_user_summary USING (company_seq) JOIN newest_accounts USING (company_code)
WHERE user_count <> users_total
ORDER BY abs(diff_active) DESC, company_seq LIMIT 50
