-- uses: countable_trips, enrich_trips
SELECT t.company_seq, strftime(t.trip_date, '%Y-%m') AS trip_month, count(*) AS trips,
  count(DISTINCT t.trip_date) AS active_days, count(DISTINCT user_uid) AS drivers,
  count(DISTINCT vehicle_seq) AS vehicles, coalesce(sum(t.distance), 0)::BIGINT AS distance_total,
  coalesce(sum(t.distance) FILTER (is_general_business), 0)::BIGINT AS business_distance,
  sum(list_sum([0, oil_amount, toll_amount, etc_amount]))::BIGINT AS cost_total,
  count(*) FILTER (NOT is_admin_created) AS member_trips, count(*) FILTER (is_gps_trip) AS gps_trips,
  count(*) FILTER (has_auto_trigger) AS auto_trips, count(*) FILTER (has_cost_entry) AS cost_trips,
  count(*) FILTER (is_in_approval_flow) AS approval_trips, count(*) FILTER (is_connected_car) AS connected_trips
FROM countable_trips t JOIN enrich_trips USING (trip_id)
WHERE t.company_seq IS NOT NULL
GROUP BY 1, 2
