-- The signed-up accounts of the report date, tests included.
-- uses: full_accounts
SELECT * FROM full_accounts WHERE snapshot_date = '2026-11-18' AND signup_date IS NOT NULL
