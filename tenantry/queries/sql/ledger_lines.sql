-- Ledger lines with their date and numbers read; each is null where it cannot be read.
SELECT *,
  CASE WHEN regexp_full_match(pay_date, '\d{4}-\d\d-\d\d') AND pay_date >= '0001'
    THEN try_cast(pay_date AS DATE) END AS paid_date,
  CASE WHEN amount_text = '' THEN 0 WHEN regexp_full_match(amount_text, '[+-]?\d+')
    THEN try_cast(amount_text AS BIGINT) END AS paid,
  CASE WHEN fleet_text = '' THEN 0 WHEN regexp_full_match(fleet_text, '[+-]?\d+')
    THEN try_cast(fleet_text AS BIGINT) END AS vehicles,
  paid_date IS NOT NULL AND paid IS NOT NULL AND vehicles IS NOT NULL AS is_valid
FROM (
  SELECT *, regexp_replace(coalesce(amount, ''), '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g') AS amount_text,
    regexp_replace(coalesce(vehicle_count, ''), '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g') AS fleet_text
  FROM payment_ledger)
