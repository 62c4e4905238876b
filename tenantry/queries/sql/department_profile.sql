-- Quartiles are exact here, as the report's sketch is on small data.
-- uses: current_setups
SELECT count(*) AS departments, count(DISTINCT company_seq) AS companies, count(*)
  FILTER (depth = 0) AS root_departments,
  min(depth) AS depth_min, quantile_disc(depth, 0.25) AS depth_q1,
  quantile_disc(depth, 0.5) AS depth_median, quantile_disc(depth, 0.75) AS depth_q3, max(depth) AS depth_max
FROM current_setups WHERE feed = 'department'
