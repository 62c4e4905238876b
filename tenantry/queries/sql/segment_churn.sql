-- uses: real_stages
SELECT CASE WHEN is_single_seat THEN 'single_seat' WHEN is_stalled THEN 'stalled' WHEN has_expanded THEN 'expanded'
    ELSE 'other' END AS segment,
  count(*) AS companies, count(*) FILTER (is_withdrawn) AS withdrawn,
  ((2000 * withdrawn + companies) // nullif(2 * companies, 0)) / 10 AS withdrawn_pct, count(*)
    FILTER (is_auto_pay) AS auto_pay_on,
  sign(sum(license_count)) * ((20 * abs(sum(license_count)) + count(license_count)) // nullif(2 * count(license_count),
    0)) / 10
    AS avg_seats,
  round((100 * avg(seat_fill_rate))::DECIMAL(30, 9), 1)::DOUBLE AS avg_fill_pct
FROM real_stages GROUP BY 1
