-- The current trips, with tombstones applied.
SELECT * REPLACE (CASE WHEN NOT is_deleted AND trip_id IN (SELECT trip_id FROM trip_feed WHERE feed = 'trip_deleted')
  THEN true ELSE is_deleted END AS is_deleted)
FROM (SELECT *, first_value(updated_at) OVER (PARTITION BY trip_id ORDER BY dt) AS first_version FROM trip_feed
  WHERE feed = 'trip')
QUALIFY row_number() OVER (
  PARTITION BY trip_id ORDER BY CASE WHEN first_version IS NOT NULL THEN updated_at END DESC NULLS LAST, dt) = 1
