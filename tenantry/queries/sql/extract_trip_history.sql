-- uses: current_trips
SELECT feed, year(trip_date)::INT AS trip_year, count(*) AS row_count, min(trip_id) AS min_trip_id,
  max(trip_id) AS max_trip_id,
  count(DISTINCT company_seq) AS companies, coalesce(sum(distance), 0)::BIGINT AS distance_total,
  max(updated_at) AS last_updated_at
FROM (
  FROM current_trips
  UNION ALL BY NAME
  (FROM trip_feed WHERE feed = 'trip_deleted' QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY dt DESC) = 1))
GROUP BY 1, 2
