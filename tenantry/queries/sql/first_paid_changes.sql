-- Each account's earliest switch to paying in the all-accounts feed.
-- uses: daily_account_changes
SELECT * FROM daily_account_changes WHERE change_type = 'new_paid'
QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY snapshot_date) = 1
