-- uses: real_stages
SELECT trip_threshold, count(*) FILTER (NOT is_withdrawn) AS alive, count(*) FILTER (is_withdrawn) AS churned,
  ((2000 * count(*) FILTER (span <= 30 AND NOT is_withdrawn) + alive) // nullif(2 * alive, 0)) / 10
    AS alive_reached_pct,
  ((2000 * count(*) FILTER (span <= 30 AND is_withdrawn) + churned) // nullif(2 * churned, 0)) / 10
    AS churned_reached_pct
FROM (
  SELECT is_withdrawn, unnest([1, 3, 5, 10]) AS trip_threshold,
    unnest([days_to_trip_1, days_to_trip_3, days_to_trip_5, days_to_trip_10]) AS span
  FROM real_stages)
GROUP BY 1
