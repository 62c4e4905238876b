-- uses: dated_trips
SELECT driving_type, count(*) AS row_count, count(*) FILTER (is_auto_start) AS auto_start_rows FROM dated_trips
  GROUP BY 1
