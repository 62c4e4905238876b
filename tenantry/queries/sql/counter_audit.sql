-- uses: loaded_snapshots
SELECT feed, snapshot_date, count(*) AS pairs, count(*) FILTER (growth < 0) AS trip_drops,
  count(*) FILTER (distance_fell) AS distance_drops,
  coalesce(sum(growth) FILTER (trip_count_today IS NOT NULL), 0)::BIGINT AS total_growth,
  coalesce(sum(trip_count_today) FILTER (growth IS NOT NULL), 0)::BIGINT AS today_sum,
  total_growth - today_sum AS missed_trips
FROM (
  SELECT a.*, a.trip_count_total - p.trip_count_total AS growth, a.total_distance < p.total_distance AS distance_fell
  FROM loaded_snapshots a
  JOIN loaded_snapshots p ON p.feed = a.feed AND p.company_code = a.company_code
    AND p.snapshot_date = a.snapshot_date - 1)
GROUP BY 1, 2
