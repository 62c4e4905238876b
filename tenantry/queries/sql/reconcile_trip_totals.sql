-- uses: current_companies, dated_trips, loaded_snapshots
WITH reported AS (
  SELECT snapshot_date, company_code, trip_count_total, total_distance, true AS has_snapshot
  FROM loaded_snapshots WHERE feed = 'full' AND snapshot_date BETWEEN '2026-11-07' AND '2026-11-20'),
account_days AS (
  SELECT snapshot_date, company_code FROM reported
  UNION
  SELECT compared, company_code
  FROM (SELECT *, DATE '2026-11-07' + unnest(range(14))::INT AS compared FROM current_companies)
  WHERE company_code IS NOT NULL AND signup_date::DATE <= compared),
fates AS (
  SELECT company_code AS code, trip_date, distance,
    CASE WHEN coalesce(is_deleted, true) THEN 'deleted' WHEN merge_parent_seq <> 0 THEN 'merged'
         WHEN overlap_state = 'REJECT' THEN 'rejected' ELSE 'counted' END AS fate
  FROM dated_trips JOIN current_companies USING (company_seq)),
totals AS (
  SELECT snapshot_date, company_code, count(*) FILTER (fate = 'counted') AS source_trips,
    coalesce(sum(distance) FILTER (fate = 'counted'), 0)::BIGINT AS source_distance,
    count(*) FILTER (fate = 'deleted') AS deleted_trips, count(*) FILTER (fate = 'merged') AS merged_trips,
    count(*) FILTER (fate = 'rejected') AS rejected_trips
  FROM account_days LEFT JOIN fates ON code = company_code AND trip_date <= snapshot_date GROUP BY ALL)
SELECT snapshot_date, company_code, coalesce(holders, 0) AS companies, source_trips, source_distance, deleted_trips,
  merged_trips, rejected_trips, trip_count_total AS snapshot_trips, total_distance AS snapshot_distance,
  source_trips - trip_count_total AS trip_difference, source_distance - total_distance AS distance_difference,
  CASE WHEN has_snapshot IS NULL THEN 'source_only' WHEN holders IS NULL THEN 'snapshot_only'
       WHEN trip_difference = 0 AND distance_difference = 0 THEN 'match'
       WHEN trip_difference <> 0 OR distance_difference <> 0 THEN 'differs' ELSE 'unknown' END AS status
FROM totals
LEFT JOIN reported USING (snapshot_date, company_code)
LEFT JOIN (SELECT company_code, count(*) AS holders FROM current_companies GROUP BY 1) USING (company_code)
