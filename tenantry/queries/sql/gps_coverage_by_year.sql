-- uses: dated_trips
SELECT year(trip_date)::INT AS trip_year, count(*) AS row_count, count(*) FILTER (gps_distance > 0) AS gps_rows,
  ((2000 * gps_rows + row_count) // nullif(2 * row_count, 0)) / 10 AS gps_pct,
  count(*) FILTER ((gps_distance IS NULL OR gps_distance = 0) AND distance > 0) AS manual_rows
FROM dated_trips GROUP BY 1
