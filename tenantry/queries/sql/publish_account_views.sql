-- uses: newest_accounts, dedup_latest_accounts
SELECT company_code, snapshot_date, is_booking_date, plan_detail, is_test, manual_override, is_excluded,
  'https://admin.example/company?seq=' || sequence_id AS admin_url
FROM newest_accounts JOIN dedup_latest_accounts USING (company_code, snapshot_date)
WHERE is_booking_date IS NOT NULL
