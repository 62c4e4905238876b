-- uses: loaded_snapshots
SELECT snapshot_date, company_code,
  CASE WHEN growth IS NOT NULL THEN greatest(growth, 0) END AS distance_delta,
  CASE WHEN trip_count_total <> 0 THEN first_5_trips_distance / least(trip_count_total, 5) END AS avg_distance_first_5,
  total_distance / nullif(trip_count_total, 0) AS avg_distance_per_trip,
  distance_delta / nullif(user_count, 0) AS avg_distance_per_user,
  (first_trip_date_start::DATE - signup_date::DATE)::INT AS days_to_first_trip,
  (snapshot_date - signup_date::DATE)::INT AS days_since_signup,
  (snapshot_date - last_trip_date_start::DATE)::INT AS days_since_last_trip,
  (snapshot_date - pc_last_login_date::DATE)::INT AS days_since_last_login,
  coalesce(total_distance > 0, false)::INT AS has_distance,
  (first_trip_date_start IS NOT NULL)::INT AS has_first_trip,
  coalesce(trip_count_total >= 2, false)::INT AS is_repeat,
  coalesce(has_app_login, false)::INT AS app_login_flag,
  coalesce(is_trial_active, false)::INT AS trial_flag
FROM (
  SELECT *, total_distance - lag(total_distance) OVER (PARTITION BY company_code ORDER BY snapshot_date) AS growth
  FROM loaded_snapshots WHERE feed = 'recent')
