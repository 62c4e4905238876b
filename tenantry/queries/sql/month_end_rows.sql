-- The snapshot row that stands for each account at each month end, by a plain range join.
-- uses: recent_accounts
SELECT *, snapshot_date > ref_date AS is_grace
FROM (SELECT strftime(snapshot_date, '%Y-%m') AS ref_month, max(snapshot_date) AS ref_date FROM recent_accounts
  GROUP BY 1)
JOIN recent_accounts
  ON snapshot_date <= ref_date OR (snapshot_date = ref_date + 1 AND strftime(signup_date, '%Y-%m') = ref_month)
QUALIFY row_number() OVER (PARTITION BY ref_month, company_code ORDER BY is_grace, snapshot_date DESC) = 1
