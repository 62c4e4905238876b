WITH keys AS (
  SELECT DISTINCT feed, dt, snapshot_date, company_code FROM account_snapshots WHERE company_code IS NOT NULL),
arrivals AS (SELECT feed, snapshot_date, company_code, min(dt) AS first_dt FROM keys GROUP BY ALL),
days AS (
  SELECT feed, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS target_date
  FROM account_snapshots WHERE feed IN ('recent', 'full') GROUP BY feed)
SELECT feed, target_date, if(filled, 'SUCCESS', 'EMPTY') AS status, inserted_rows,
  delivered - inserted_rows AS updated_rows, rejected_rows
FROM (
  SELECT *,
    EXISTS (FROM keys k WHERE k.feed = d.feed AND snapshot_date = target_date AND dt <= target_date) AS filled,
    (SELECT count(*) FROM arrivals a WHERE a.feed = d.feed AND first_dt = target_date) AS inserted_rows,
    (SELECT count(*) FROM keys k WHERE k.feed = d.feed AND dt = target_date) AS delivered,
    (SELECT count(*) FROM account_snapshots s WHERE s.feed = d.feed AND dt = target_date AND company_code IS NULL)
      AS rejected_rows
  FROM days d)
