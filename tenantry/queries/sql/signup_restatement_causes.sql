-- uses: usage_classes, full_accounts
WITH listed AS (
  SELECT snapshot_date, company_code, signup_class,
    time_bucket(INTERVAL 7 DAY, signup_date::DATE, DATE '2026-01-01') AS week
  FROM usage_classes WHERE signup_date::DATE BETWEEN '2026-01-01' AND '2026-10-14'),
sides AS (FROM full_accounts LEFT JOIN listed USING (snapshot_date, company_code))
SELECT company_code, p.week AS published_week, p.signup_class AS published_class, r.week AS recomputed_week,
  r.signup_class AS recomputed_class,
  CASE WHEN r.snapshot_date IS NULL THEN 'removed'
       WHEN p.snapshot_date IS NULL THEN 'appeared'
       WHEN p.is_test IS DISTINCT FROM r.is_test THEN 'test_changed'
       WHEN p.signup_date IS DISTINCT FROM r.signup_date THEN 'signup_changed'
       WHEN p.company_key IS DISTINCT FROM r.company_key THEN 'key_changed'
       ELSE 'priors_changed' END AS cause
FROM (FROM sides WHERE snapshot_date = '2026-10-15') p
FULL JOIN (FROM sides WHERE snapshot_date = '2026-11-18') r USING (company_code)
WHERE p.week IS DISTINCT FROM r.week OR p.signup_class IS DISTINCT FROM r.signup_class
