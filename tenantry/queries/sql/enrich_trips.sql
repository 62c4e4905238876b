-- uses: current_trips, current_setups
SELECT trip_id, company_seq, trip_date, distance, purpose_code, purpose_name, purpose_type, is_general_business,
  CASE WHEN is_deleted OR merge_parent_seq <> 0 OR overlap_state = 'REJECT' THEN false
       WHEN is_deleted IS NOT NULL THEN true END AS is_countable,
  CASE WHEN is_admin_created THEN 'admin' ELSE 'member' END AS actor,
  coalesce(gps_distance, 0) > 0 AS is_gps_trip, coalesce(driving_type, '수동') <> '수동' AS has_auto_trigger,
  list_sum([0, oil_amount, toll_amount, etc_amount]) > 0 AS has_cost_entry,
  approval_status IN ('N', 'X') AS is_in_approval_flow, coalesce(connected_car_save, 'N') <> 'N' AS is_connected_car
FROM current_trips
LEFT JOIN (
  FROM current_setups WHERE feed = 'purpose'
  QUALIFY setup_id = max(setup_id) OVER (PARTITION BY company_seq, purpose_code)) USING (company_seq, purpose_code)
