-- uses: current_companies, countable_trips
SELECT company_seq, days[1] AS trip_1_date, days[3] AS trip_3_date, days[5] AS trip_5_date, days[10] AS trip_10_date,
  (days[1] - signup_date::DATE)::INT AS days_to_trip_1, (days[3] - signup_date::DATE)::INT AS days_to_trip_3,
  (days[5] - signup_date::DATE)::INT AS days_to_trip_5, (days[10] - signup_date::DATE)::INT AS days_to_trip_10,
  days[5] IS NOT NULL AS reached_five
FROM current_companies
LEFT JOIN (SELECT company_seq, list(trip_date ORDER BY trip_date) AS days FROM countable_trips GROUP BY 1)
  USING (company_seq)
