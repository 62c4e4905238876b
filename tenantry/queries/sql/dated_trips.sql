-- The current trips from 2016 on.
-- uses: current_trips
SELECT * FROM current_trips WHERE trip_date >= '2016-01-01'
