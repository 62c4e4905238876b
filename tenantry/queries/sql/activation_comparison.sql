-- Quartiles are exact here, as the report's sketch is on small data.
-- uses: real_stages
SELECT CASE WHEN is_withdrawn THEN 'withdrawn' ELSE 'retained' END AS status, measure, count(*) AS companies,
  count(*) FILTER (s.reached_five) AS reached_five,
  ((2000 * count(*) FILTER (s.reached_five) + companies) // nullif(2 * companies, 0)) / 10 AS reached_five_pct,
  count(*) FILTER (s.invited_but_no_trip) AS invited_but_no_trip, count(*) FILTER (is_stalled) AS stalled,
  count(span) AS value_count, min(span) AS days_min, quantile_disc(span, 0.25) AS days_q1,
  quantile_disc(span, 0.5) AS days_median, quantile_disc(span, 0.75) AS days_q3, max(span) AS days_max
FROM real_stages UNPIVOT INCLUDE NULLS (span FOR measure IN (
  days_to_trip_1, days_to_trip_3, days_to_trip_5, days_to_trip_10, days_to_member_trip, days_admin_to_member_trip)) s
WHERE NOT is_single_seat
GROUP BY 1, 2
