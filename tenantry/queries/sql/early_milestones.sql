-- The companies that the withdrawal model scores, with all that it returns apart from the risk.
-- uses: real_stages
SELECT company_seq, ((company_seq % 5 + 5) % 5)::INT AS fold, is_withdrawn,
  len(list_filter(
    [days_to_admin_login, days_to_admin_trip, days_to_member_invite, days_to_member_login, days_to_member_trip],
    lambda span: span <= 30))::INT AS early_milestones
FROM real_stages
WHERE is_withdrawn IS NOT NULL AND signup_date::DATE <= '2026-10-21'
