-- uses: current_payments
SELECT error_message, count(*) AS row_count FROM current_payments
WHERE feed = 'pay_schedule' AND status = 'E' AND error_message IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 50
