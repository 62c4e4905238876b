-- uses: monthly_account_base
SELECT ref_month, plan_detail, list_position(['premium', 'plus', 'free', 'trial'], plan_detail)::INT AS plan_order,
  count(*) AS company_count, sum(seats)::BIGINT AS license_total, sum(seats) / count(*) AS avg_license,
  sum(vehicle_count)::BIGINT AS vehicle_count, sum(user_count)::BIGINT AS user_count
FROM monthly_account_base
WHERE is_counted AND signup_month = ref_month
GROUP BY ref_month, plan_detail
