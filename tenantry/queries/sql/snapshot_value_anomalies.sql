-- uses: loaded_snapshots
SELECT feed, snapshot_date, count(*) AS accounts,
  count(*) FILTER (first_trip_date_start < '1970-01-02' OR last_trip_date_start < '1970-01-02') AS epoch_trips,
  count(*) FILTER (first_trip_date_start::DATE > snapshot_date OR last_trip_date_start::DATE > snapshot_date)
    AS future_trips,
  count(*) FILTER (first_trip_date_start < signup_date OR last_trip_date_start < signup_date) AS pre_signup_trips,
  count(*) FILTER (list_min(distances) < 0) AS negative_distances,
  count(*) FILTER (list_max(distances) >= 1000000000) AS extreme_distances
FROM (SELECT *, [first_trip_distance, first_5_trips_distance, last_trip_day_distance, total_distance] AS distances
  FROM loaded_snapshots)
GROUP BY 1, 2
