-- Each account's newest row in the 90-day feed.
-- uses: recent_accounts
SELECT * FROM recent_accounts QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY company_code)
