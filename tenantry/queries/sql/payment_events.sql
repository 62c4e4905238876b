-- uses: current_payments
SELECT feed, payment_id, company_seq, created_at::DATE AS event_date,
  CASE WHEN contract_type IN ('SCHEDULE', 'RENEW', 'RETRY', 'AGAIN') THEN 'renewal'
       WHEN contract_type IN ('UPGRADE', 'CHANGE', 'addCar', 'add') THEN 'expansion'
       WHEN contract_type = 'OFFICIAL' THEN 'conversion' ELSE 'other' END AS attempt_type,
  CASE WHEN state = 'Cancel' THEN 'cancel' WHEN refund_amount > 0 THEN 'refund' WHEN state = 'Complete' THEN 'success'
       ELSE 'pending' END AS result,
  contract_type AS raw_type, CASE plan_level WHEN 1 THEN 'free' WHEN 2 THEN 'plus' WHEN 3
    THEN 'premium' END AS plan_name,
  license_count, amount, refund_amount, coalesce(amount, 0) - coalesce(refund_amount, 0) AS net_amount,
  NULL::VARCHAR AS error_message
FROM current_payments WHERE feed = 'payment'
UNION ALL
SELECT feed, payment_id, company_seq, pay_date::DATE, 'renewal',
  MAP {'R': 'reserved', 'Y': 'success', 'C': 'cancel', 'E': 'fail'}[status], status,
  CASE plan_level WHEN 1 THEN 'free' WHEN 2 THEN 'plus' WHEN 3 THEN 'premium' END,
  license_count, amount, NULL, CASE WHEN status = 'Y' THEN amount ELSE 0 END, error_message
FROM current_payments WHERE feed = 'pay_schedule'
