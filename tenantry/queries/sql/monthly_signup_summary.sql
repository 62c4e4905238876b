-- uses: monthly_account_base
SELECT ref_month, count(*) AS signup_count, count(*) FILTER (paid) / count(*) AS paid_conversion_rate,
  sum(CASE WHEN paid THEN seats ELSE 0 END) / nullif(count(*) FILTER (paid), 0) AS avg_license_paid,
  sum(seats) / count(*) AS avg_license_all, count(*) FILTER (paid) AS paid_count,
  sum(seats)::BIGINT AS license_total, sum(vehicle_count)::BIGINT AS vehicle_count
FROM (SELECT *, plan_detail IN ('plus', 'premium') AS paid FROM monthly_account_base)
WHERE is_counted AND signup_month = ref_month
GROUP BY ref_month
