-- uses: real_stages
SELECT is_single_seat, has_expanded, count(*) AS companies, count(*) FILTER (is_withdrawn) AS withdrawn,
  ((2000 * withdrawn + companies) // nullif(2 * companies, 0)) / 10 AS withdrawn_pct, count(*)
    FILTER (is_auto_pay) AS auto_pay_on,
  count(first_payment_date) AS ever_paid,
  sign(sum(license_count)) * ((20 * abs(sum(license_count)) + count(license_count)) // nullif(2 * count(license_count),
    0)) / 10
    AS avg_seats,
  round((100 * avg(member_activation_rate))::DECIMAL(30, 9), 1)::DOUBLE AS avg_activation_pct
FROM real_stages GROUP BY 1, 2
