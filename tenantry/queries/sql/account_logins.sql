SELECT company_code,
  nullif(lower(regexp_replace(login_id, '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g')), '') AS login_id,
  CASE WHEN signup_type IN ('PC', 'PC(데모)') THEN 'pc' WHEN signup_type IN ('Mobile', 'AOS', 'iOS')
    THEN lower(signup_type)
       ELSE 'unknown' END AS signup_type,
  count(*) OVER (PARTITION BY company_code) AS line_count
FROM account_export
WHERE company_code <> ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY company_code)
