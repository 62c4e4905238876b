-- uses: signup_trends
SELECT period_start AS week_start, measure,
  max(figure) FILTER (snapshot_date = '2026-10-15') AS published_value,
  max(figure) FILTER (snapshot_date = '2026-11-18') AS recomputed_value,
  recomputed_value - published_value AS difference
FROM signup_trends UNPIVOT (figure FOR measure IN (accounts, new_companies, returning_accounts, duplicate_accounts))
WHERE grain = 'week' AND period_start BETWEEN '2026-01-01' AND '2026-10-08'
GROUP BY 1, 2
HAVING published_value IS DISTINCT FROM recomputed_value
