-- uses: loaded_snapshots
SELECT snapshot_date, company_code,
  CASE WHEN vehicle_count = 0 THEN 0 WHEN vehicle_count BETWEEN 1 AND 1 THEN 1
       WHEN vehicle_count BETWEEN 1 AND 3 THEN 2 WHEN vehicle_count BETWEEN 1 AND 9 THEN 3
       WHEN vehicle_count IS NOT NULL THEN 4 END AS vehicle_segment,
  CASE WHEN user_count = 0 THEN 0 WHEN user_count BETWEEN 1 AND 1 THEN 1
       WHEN user_count BETWEEN 1 AND 5 THEN 2 WHEN user_count BETWEEN 1 AND 20 THEN 3
       WHEN user_count IS NOT NULL THEN 4 END AS user_segment,
  CASE WHEN trip_count_total = 0 THEN 0 WHEN trip_count_total BETWEEN 1 AND 1 THEN 1
       WHEN trip_count_total BETWEEN 1 AND 5 THEN 2 WHEN trip_count_total BETWEEN 1 AND 20 THEN 3
       WHEN trip_count_total IS NOT NULL THEN 4 END AS trip_segment,
  CASE WHEN total_distance = 0 THEN 0 WHEN total_distance BETWEEN 1 AND 30 THEN 1
       WHEN total_distance BETWEEN 1 AND 200 THEN 2 WHEN total_distance BETWEEN 1 AND 1000 THEN 3
       WHEN total_distance IS NOT NULL THEN 4 END AS distance_segment
FROM loaded_snapshots WHERE feed = 'recent'
