-- uses: real_stages
SELECT coalesce(['1', '2-3', '4-10',
  '11+'][1 + (license_count > 1)::INT + (license_count > 3)::INT + (license_count > 10)::INT],
    'unknown') AS seat_bucket,
  ['0', '1', '2-3', '2-3', '4+'][1 + least(users_total, 4)] AS user_bucket,
  count(*) AS companies, count(*) FILTER (is_withdrawn) AS withdrawn, count(*) FILTER (member_trips > 0) AS expanded,
  count(first_payment_date) AS ever_paid,
  ((2 * sum(admin_trips) + companies) // (2 * companies))::DOUBLE AS avg_admin_trips,
  ((2 * sum(member_trips) + companies) // (2 * companies))::DOUBLE AS avg_member_trips
FROM real_stages GROUP BY 1, 2
