-- uses: real_stages
SELECT is_single_seat, stage, count(*) AS companies, count(*) FILTER (NOT is_withdrawn) AS alive,
  count(first_payment_date) AS ever_paid,
  sign(sum(days_stuck)) * ((2 * abs(sum(days_stuck)) + count(days_stuck)) // nullif(2 * count(days_stuck), 0)) / 1
    AS avg_days_stuck,
  sign(sum(license_count)) * ((20 * abs(sum(license_count)) + count(license_count)) // nullif(2 * count(license_count),
    0)) / 10
    AS avg_seats
FROM real_stages GROUP BY 1, 2
