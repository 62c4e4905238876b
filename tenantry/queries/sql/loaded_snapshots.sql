-- Both snapshot feeds as loaded: one row per feed, day and account, with times read and the plan decided.
SELECT * EXCLUDE (data_collection_time, signup_date, is_booking_date, pc_first_login_date, pc_last_login_date,
    first_trip_date_start, first_trip_date_arrival, last_trip_date_start, last_trip_date_arrival),
  CASE WHEN regexp_full_match(COLUMNS('^(.*_time|(signup|is_booking|pc_.*)_date|.*_trip_date_.*)$'),
      '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND COLUMNS('^(.*_time|(signup|is_booking|pc_.*)_date|.*_trip_date_.*)$') >= '0001'
    THEN try_cast(COLUMNS('^(.*_time|(signup|is_booking|pc_.*)_date|.*_trip_date_.*)$') AS TIMESTAMP) END AS "\0",
  upper(regexp_replace(pricing_plan, '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g')) AS plan,
  CASE WHEN plan IS NULL OR plan = 'FREE' THEN 'free' WHEN is_trial_active THEN 'trial'
       WHEN plan = 'PLUS' THEN 'plus' ELSE 'premium' END AS plan_detail,
  plan_detail IN ('plus', 'premium') AS is_paid,
  CASE WHEN is_paid THEN license_type ELSE vehicle_count END AS seats
FROM account_snapshots
WHERE company_code IS NOT NULL AND feed IN ('recent', 'full')
QUALIFY row_number() OVER (PARTITION BY feed, snapshot_date, company_code ORDER BY dt DESC, sequence_id DESC) = 1
