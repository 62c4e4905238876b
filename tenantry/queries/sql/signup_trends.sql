-- The signup trend per snapshot.
-- uses: usage_classes
SELECT snapshot_date, grain, period_start, count(*) AS accounts, count(*)
  FILTER (signup_class = 'new') AS new_companies,
  count(*) FILTER (signup_class = 'returning') AS returning_accounts,
  count(*) FILTER (signup_class = 'duplicate') AS duplicate_accounts
FROM (
  SELECT *, 'month' AS grain, date_trunc('month', signup_date)::DATE AS period_start FROM usage_classes
  UNION ALL
  SELECT *, 'week', (signup_date::DATE - ((dayofweek(signup_date) + 3) % 7)::INT) FROM usage_classes
  WHERE signup_date >= '2026-01-01')
GROUP BY ALL
