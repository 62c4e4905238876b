-- uses: new_signups, classify_signups, first_trial_and_payment, reconciled_first_payments, ledger_weeks
WITH payments AS (SELECT * FROM reconciled_first_payments WHERE scope = 'funnel'),
trials AS (
  SELECT trial_date, trial_vehicles, p.paid_date
  FROM first_trial_and_payment LEFT JOIN payments p USING (company_code) WHERE obs_start = '2026-07-25')
SELECT week_start, new_accounts, new_vehicles, trial_accounts, trial_vehicles, paid_accounts, paid_vehicles,
  trials_converted, trials_converted / nullif(trial_accounts, 0) AS conversion_rate,
  DATE '2026-11-18' - week_start < 21 AS is_immature, week_start IN (FROM ledger_weeks) AS is_ledger_week,
  EXISTS (FROM classify_signups WHERE signup_class <> 'new' AND signup_date::DATE <= '2026-09-15'
    AND signup_date::DATE BETWEEN w.week_start AND w.week_start + 6) AS state_substituted
FROM (SELECT generate_series::DATE AS week_start
  FROM generate_series(DATE '2026-08-27', DATE '2026-11-12', INTERVAL 7 DAY)) w,
  (SELECT count(*) AS new_accounts, coalesce(sum(recent_vehicles), 0)::BIGINT AS new_vehicles
   FROM new_signups n WHERE n.week_start = w.week_start),
  (SELECT count(*) AS trial_accounts, coalesce(sum(trial_vehicles), 0)::BIGINT AS trial_vehicles,
     count(*) FILTER (paid_date >= trial_date) AS trials_converted
   FROM trials WHERE trial_date BETWEEN w.week_start AND w.week_start + 6),
  (SELECT count(*) AS paid_accounts, coalesce(sum(vehicles), 0)::BIGINT AS paid_vehicles
   FROM payments WHERE paid_date BETWEEN w.week_start AND w.week_start + 6)
