-- uses: loaded_snapshots
WITH days AS (SELECT * FROM loaded_snapshots WHERE feed = 'full')
SELECT a.snapshot_date, a.company_code,
  a.trip_count_total - d1.trip_count_total AS trips_1d, a.trip_count_total - d7.trip_count_total AS trips_7d,
  a.trip_count_total - d30.trip_count_total AS trips_30d,
  a.total_distance - d7.total_distance AS distance_7d, a.total_distance - d30.total_distance AS distance_30d
FROM days a
LEFT JOIN days d1 ON d1.company_code = a.company_code AND d1.snapshot_date = a.snapshot_date - 1
LEFT JOIN days d7 ON d7.company_code = a.company_code AND d7.snapshot_date = a.snapshot_date - 7
LEFT JOIN days d30 ON d30.company_code = a.company_code AND d30.snapshot_date = a.snapshot_date - 30
