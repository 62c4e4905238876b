-- uses: payment_events, company_profile
SELECT coalesce(strftime(event_date, '%Y-%m'), 'unknown') AS event_month, coalesce(plan_name, 'unknown') AS plan_name,
  attempt_type,
  count(*) FILTER (kind = 'payment success') AS payments,
  count(DISTINCT company_seq) FILTER (kind = 'payment success') AS paying_companies,
  coalesce(sum(net_amount) FILTER (kind = 'payment success'), 0)::BIGINT AS revenue,
  count(*) FILTER (kind = 'payment refund') AS refunds,
  coalesce(sum(refund_amount) FILTER (kind = 'payment refund'), 0)::BIGINT AS refunded_amount,
  coalesce(sum(net_amount) FILTER (kind = 'payment refund'), 0)::BIGINT AS refund_remainder,
  coalesce(sum(amount) FILTER (kind = 'payment cancel'), 0)::BIGINT AS cancelled_amount,
  coalesce(sum(amount) FILTER (kind = 'payment pending'), 0)::BIGINT AS pending_amount,
  count(*) FILTER (kind = 'pay_schedule fail') AS failed_charges,
  coalesce(sum(amount) FILTER (kind = 'pay_schedule fail'), 0)::BIGINT AS failed_amount,
  coalesce(sum(amount) FILTER (kind = 'pay_schedule reserved'), 0)::BIGINT AS reserved_amount
FROM (SELECT *, feed || ' ' || result AS kind FROM payment_events)
ANTI JOIN (SELECT company_seq FROM company_profile WHERE is_test) USING (company_seq)
GROUP BY 1, 2, 3
