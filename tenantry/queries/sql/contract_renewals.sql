-- uses: payment_events, current_payments, company_profile, countable_trips
WITH purchases AS (
  SELECT p.* FROM current_payments p JOIN payment_events e USING (feed, payment_id)
  WHERE feed = 'payment' AND result = 'success' AND attempt_type IN ('conversion', 'renewal')
    AND contract_begin_date IS NOT NULL AND contract_end_date IS NOT NULL
    AND p.company_seq IN (SELECT company_seq FROM company_profile WHERE NOT is_test)),
terms AS (
  SELECT company_seq, contract_end_date, license_count,
    (SELECT min(contract_begin_date) FROM purchases later
     WHERE later.company_seq = p.company_seq AND later.contract_end_date > p.contract_end_date) AS next_begin_date
  FROM purchases p WHERE contract_end_date <= '2026-11-20'
  QUALIFY payment_id = max(payment_id) OVER (PARTITION BY company_seq, contract_end_date))
SELECT terms.*,
  CASE WHEN next_begin_date <= contract_end_date + 30 THEN 'renewed' WHEN contract_end_date > '2026-10-21' THEN 'open'
       ELSE 'lapsed' END AS outcome,
  (SELECT count(*) FROM payment_events e WHERE e.company_seq = terms.company_seq AND result = 'fail'
     AND event_date BETWEEN contract_end_date AND contract_end_date + 30) AS failed_charges,
  trips, member_trips, trips_30d
FROM terms
JOIN (
  SELECT terms.company_seq, contract_end_date, count(trip_id) AS trips,
    count(*) FILTER (NOT is_admin_created) AS member_trips,
    count(*) FILTER (trip_date >= contract_end_date - 29) AS trips_30d
  FROM terms LEFT JOIN countable_trips t ON t.company_seq = terms.company_seq AND trip_date <= contract_end_date
  GROUP BY ALL) USING (company_seq, contract_end_date)
