WITH days AS (
  SELECT feed, snapshot_date, count(dt) AS landed_rows, count(DISTINCT company_code) AS accounts,
    count(*) FILTER (dt > snapshot_date) AS late_rows
  FROM (
    SELECT feed, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM account_snapshots WHERE feed IN ('recent', 'full') GROUP BY feed)
  LEFT JOIN account_snapshots USING (feed, snapshot_date)
  GROUP BY 1, 2)
SELECT d.*, p.accounts AS previous_accounts, n.accounts AS next_accounts,
  CASE WHEN d.accounts = 0 THEN 'missing' WHEN d.accounts < p.accounts / 2 OR d.accounts < n.accounts / 2 THEN 'thin'
       WHEN d.late_rows = d.landed_rows THEN 'late' ELSE 'ok' END AS status
FROM days d
LEFT JOIN days p ON p.feed = d.feed AND p.snapshot_date = d.snapshot_date - 1
LEFT JOIN days n ON n.feed = d.feed AND n.snapshot_date = d.snapshot_date + 1
