-- uses: company_profile, current_users, current_setups
SELECT company_seq, count(user_id) AS users_total,
  count(*) FILTER (u.enabled_state = 'Y') AS users_active, count(*) FILTER (u.enabled_state = 'N') AS users_pending,
  count(*) FILTER (u.enabled_state = 'X') AS users_withdrawn, count(*)
    FILTER (u.enabled_state = 'B') AS users_suspended,
  count(*) FILTER (u.enabled_state = 'C') AS users_device_change, count(*) FILTER (role_seq = 0) AS admins,
  users_total - admins AS members,
  count(*) FILTER (role_seq IS DISTINCT FROM 0 AND u.enabled_state = 'Y') AS members_active,
  min(created_at) AS first_user_at, max(created_at) AS last_user_at,
  count(*) FILTER (created_at >= '2026-08-23') AS users_added_90d, count(DISTINCT email_domain) AS email_domains,
  count(*) FILTER (email_domain IN ('freemail.example', 'postbox.example', 'webmail.example')) AS free_mail_users,
  users_total > 0 AND users_total = free_mail_users AS is_free_mail_only, members_active > 0 AS has_member,
  coalesce(max(d.size), 0) AS departments, coalesce(max(d.depth), 0) AS max_depth,
  CASE WHEN users_total > 0 THEN users_active / nullif(max(license_count), 0) END AS seat_fill_rate,
  members_active / nullif(admins, 0) AS members_per_admin, users_pending / nullif(users_total, 0) AS pending_rate
FROM company_profile
LEFT JOIN current_users u USING (company_seq)
LEFT JOIN (SELECT company_seq, count(*) AS size, max(depth) AS depth FROM current_setups WHERE feed = 'department'
  GROUP BY 1) d
  USING (company_seq)
GROUP BY company_seq
