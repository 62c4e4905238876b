-- uses: classify_signups, account_logins
WITH signups AS (
  SELECT signup_date::DATE AS day, signup_class, coalesce(signup_type, 'unknown') AS kind
  FROM classify_signups LEFT JOIN account_logins USING (company_code)),
lines AS (
  SELECT day, unnest([signup_class, signup_class || '_' || kind,
    signup_class || CASE WHEN kind IN ('pc', 'mobile') THEN '_web' WHEN kind IN ('aos', 'ios') THEN '_app' END]) AS item
  FROM signups)
SELECT item, count(*) FILTER (day BETWEEN '2026-11-12' AND '2026-11-18') AS this_week,
  count(*) FILTER (day BETWEEN '2026-11-05' AND '2026-11-11') AS last_week, this_week - last_week AS difference
FROM (SELECT unnest(['new', 'new_pc', 'new_mobile', 'new_aos', 'new_ios', 'new_unknown', 'new_web', 'new_app',
  'returning', 'duplicate']) AS item)
LEFT JOIN lines USING (item)
GROUP BY item
