-- uses: current_payments
SELECT created_at::DATE AS created_date, count(*) AS row_count, min(contract_begin_date) AS min_begin,
  max(contract_begin_date) AS max_begin
FROM current_payments WHERE feed = 'payment'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10
