-- uses: full_accounts
SELECT snapshot_date, company_code, company_key,
  if(company_key IS NULL, 1, count(*) OVER company) AS group_size,
  if(company_key IS NULL, 0, count(*) FILTER (is_paid) OVER company) AS paid_accounts,
  if(company_key IS NULL, 1, row_number() OVER (company
    ORDER BY vehicle_count DESC NULLS LAST, trip_count_total DESC NULLS LAST,
      total_distance DESC NULLS LAST, user_count DESC NULLS LAST, company_code)) AS keep_rank,
  CASE WHEN company_key IS NULL OR paid_accounts >= 2 THEN false
       WHEN paid_accounts = 1 THEN if(is_paid, false, trip_count_recent_2w < 14)
       ELSE keep_rank > 1 END AS is_excluded
FROM full_accounts
WHERE NOT is_test
WINDOW company AS (PARTITION BY snapshot_date, company_key)
