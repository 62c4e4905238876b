-- Every company is listed in every month from its signup on.
-- uses: company_profile, enrich_trips
WITH members AS (
  SELECT company_seq, signup_date::DATE AS signup_day FROM company_profile
  WHERE NOT is_test AND signup_day BETWEEN '2016-01-01' AND '2026-09-30'),
driven AS (
  SELECT company_seq, datediff('month', signup_day, trip_date) AS month_offset, count(*) AS made,
    bool_or(has_auto_trigger AND trip_date <= signup_day + 30) AS early
  FROM members JOIN enrich_trips USING (company_seq)
  WHERE is_countable AND trip_date BETWEEN signup_day AND '2026-10-31'
  GROUP BY 1, 2),
months AS (
  SELECT strftime(signup_day, '%Y-%m') AS signup_month, month_offset, coalesce(made, 0) AS made_now,
    coalesce(bool_or(early) OVER (PARTITION BY company_seq), false) AS early_auto,
    lag(made) OVER in_order IS NOT NULL AS was_active, count(made) OVER in_order AS active_so_far
  FROM (SELECT *, unnest(range(datediff('month', signup_day, DATE '2026-11-01'))) AS month_offset FROM members)
  LEFT JOIN driven USING (company_seq, month_offset)
  WINDOW in_order AS (PARTITION BY company_seq ORDER BY month_offset))
SELECT signup_month, early_auto, month_offset::INT AS month_offset, count(*) AS companies,
  sum(made_now)::BIGINT AS trips, count(*) FILTER (made_now > 0) AS active_companies,
  count(*) FILTER (was_active AND made_now = 0) AS lapsed_companies,
  count(*) FILTER (made_now > 0 AND NOT was_active AND active_so_far > 1) AS returned_companies,
  active_companies / companies AS retention_rate
FROM months
GROUP BY 1, 2, 3
