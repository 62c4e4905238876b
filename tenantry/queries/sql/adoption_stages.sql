-- uses: company_milestones, company_profile, company_user_summary
SELECT company_seq,
  len(list_filter([1, 2, 3, 4, 5], lambda step: list_count(steps[step:]) > 0))::INT AS stage,
  if(invited, 'expansion', 'admin') AS stage_group,
  (admin_login_date - signup_day)::INT AS days_to_admin_login,
    (admin_trip_date - signup_day)::INT AS days_to_admin_trip,
  (member_invite_date - signup_day)::INT AS days_to_member_invite,
  (member_login_date - signup_day)::INT AS days_to_member_login,
  (member_trip_date - signup_day)::INT AS days_to_member_trip,
  (first_payment_date - signup_day)::INT AS days_to_first_payment,
  (member_trip_date - admin_trip_date)::INT AS days_admin_to_member_trip,
  (DATE '2026-11-21'
    - list_max(list_transform(steps || [signup_day], lambda reached: coalesce(reached, DATE '1970-01-01'))))::INT
      AS days_stuck,
  member_trips > 0 AS has_expanded, invited AND NOT has_expanded AS invited_but_no_trip,
  coalesce(license_count <= 1, false) AS is_single_seat, admin_trips > 0 AND NOT invited AS admin_only,
  admin_only AND NOT is_single_seat AS is_stalled,
    members_driving / nullif(members_active, 0) AS member_activation_rate,
  CASE WHEN first_payment_date IS NOT NULL
    THEN coalesce(member_trip_date < first_payment_date, false) END AS expanded_before_payment
FROM (
  SELECT *, signup_date::DATE AS signup_day, member_invite_date IS NOT NULL AS invited,
    [admin_login_date, admin_trip_date, member_invite_date, member_login_date, member_trip_date] AS steps
  FROM company_milestones JOIN company_profile USING (company_seq) JOIN company_user_summary USING (company_seq))
