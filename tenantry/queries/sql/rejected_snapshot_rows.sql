SELECT feed, dt, snapshot_date, sequence_id, company_name
FROM account_snapshots WHERE company_code IS NULL AND feed IN ('recent', 'full')
