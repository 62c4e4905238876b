-- uses: real_stages
SELECT expanded_before_payment, count(*) AS companies, count(*) FILTER (is_withdrawn) AS withdrawn,
  sign(sum(to_pay)) * ((2 * abs(sum(to_pay)) + count(to_pay)) // nullif(2 * count(to_pay), 0)) / 1
    AS avg_days_to_payment,
  sign(sum(to_trip)) * ((2 * abs(sum(to_trip)) + count(to_trip)) // nullif(2 * count(to_trip), 0)) / 1
    AS avg_days_to_member_trip
FROM (SELECT *, days_to_first_payment AS to_pay, days_to_member_trip AS to_trip FROM real_stages)
WHERE expanded_before_payment IS NOT NULL GROUP BY 1
