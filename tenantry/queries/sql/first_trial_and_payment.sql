-- uses: repair_plan_history
WITH observed AS (
  SELECT *, row_number() OVER (PARTITION BY obs_start, company_code ORDER BY snapshot_date) AS nth
  FROM (VALUES (DATE '2026-01-26'), (DATE '2026-07-25')) starts(obs_start)
  JOIN repair_plan_history ON snapshot_date >= obs_start),
trials AS (
  SELECT obs_start, company_code, snapshot_date AS trial_date, vehicles AS trial_vehicles FROM observed WHERE in_trial
  QUALIFY nth = min(nth) OVER (PARTITION BY obs_start, company_code) AND snapshot_date > obs_start),
payments AS (
  SELECT obs_start, company_code,
    CASE WHEN nth > 1 THEN 'conversion' WHEN snapshot_date = obs_start THEN NULL WHEN instant_bank THEN 'bundled'
         ELSE 'conversion' END AS paid_kind, snapshot_date AS paid_date, vehicles AS paid_vehicles
  FROM observed WHERE is_paid
  QUALIFY nth = min(nth) OVER (PARTITION BY obs_start, company_code) AND paid_kind IS NOT NULL)
SELECT * FROM (SELECT DISTINCT obs_start, company_code FROM observed)
LEFT JOIN trials USING (obs_start, company_code) LEFT JOIN payments USING (obs_start, company_code)
