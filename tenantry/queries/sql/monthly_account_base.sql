-- uses: month_end_verdicts
SELECT ref_month, company_code, strftime(signup_date, '%Y-%m') AS signup_month, name_norm, plan_detail, seats,
  vehicle_count, user_count, group_size, keep_rank,
  CASE WHEN is_test THEN 'test' WHEN is_withdrawn THEN 'withdrawn' WHEN manual_override = 'exclude' THEN 'manual'
       WHEN NOT is_kept AND manual_override IS DISTINCT FROM 'keep' THEN 'duplicate' END AS exclude_reason,
  exclude_reason IS NULL AS is_counted
FROM month_end_verdicts
