-- uses: recent_accounts
SELECT snapshot_date, company_code, name_norm, group_size, paid_accounts, keep_rank,
  CASE WHEN paid_accounts >= 2 THEN true
       WHEN paid_accounts = 1 THEN is_paid OR coalesce(trip_count_recent_2w >= 14, false)
       ELSE keep_rank = 1 END AS is_kept,
  CASE manual_override WHEN 'exclude' THEN true WHEN 'keep' THEN false ELSE NOT is_kept END AS is_excluded,
  name_norm IS NOT NULL AND group_size > 1 AS is_duplicate_company
FROM (
  SELECT *, count(*) OVER namesakes AS group_size, count(*) FILTER (is_paid) OVER namesakes AS paid_accounts,
    row_number() OVER (namesakes ORDER BY vehicle_count DESC NULLS LAST, trip_count_total DESC NULLS LAST,
      total_distance DESC NULLS LAST, user_count DESC NULLS LAST, company_code) AS keep_rank
  FROM recent_accounts
  WINDOW namesakes AS (PARTITION BY snapshot_date, name_norm))
