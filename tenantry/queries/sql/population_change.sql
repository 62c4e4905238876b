-- uses: full_accounts
WITH steps AS (
  SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
  FROM (SELECT DISTINCT snapshot_date FROM full_accounts) QUALIFY earlier IS NOT NULL)
SELECT later AS snapshot_date, company_code, earlier AS previous_date,
  if(min(a.snapshot_date) = later, 'appeared', 'vanished') AS change_type, bool_or(is_test) AS is_test
FROM steps JOIN full_accounts a ON a.snapshot_date IN (earlier, later)
GROUP BY later, earlier, company_code HAVING count(*) = 1
