-- Replays both feeds from the start for every folder, and keeps the states that differ from the one before.
WITH folders AS (SELECT dt AS folder FROM company_feed UNION SELECT dt FROM pay_state_feed),
companies AS (
  FROM (SELECT *, first_value(updated_at) OVER (PARTITION BY company_seq ORDER BY dt) AS first_version
    FROM company_feed)
  JOIN folders ON dt <= folder
  QUALIFY row_number() OVER (PARTITION BY folder, company_seq
    ORDER BY CASE WHEN first_version IS NOT NULL THEN updated_at END DESC NULLS LAST, dt) = 1),
pay_states AS (
  FROM (SELECT *, first_value(updated_at) OVER (PARTITION BY pay_state_id ORDER BY dt) AS first_version
    FROM pay_state_feed)
  JOIN folders ON dt <= folder
  QUALIFY row_number() OVER (PARTITION BY folder, pay_state_id
    ORDER BY CASE WHEN first_version IS NOT NULL THEN updated_at END DESC NULLS LAST, dt) = 1),
states AS (
  SELECT company_seq, folder,
    CASE plan_level WHEN 1 THEN 'free' WHEN 2 THEN 'plus' WHEN 3 THEN 'premium' END AS plan_name,
    enabled_state, license_count, pay_method, is_auto_pay, is_trial_active, contract_end_date,
    (plan_name, enabled_state, license_count, pay_method, is_auto_pay, is_trial_active, contract_end_date) AS state
  FROM companies
  LEFT JOIN (FROM pay_states QUALIFY pay_state_id = max(pay_state_id) OVER (PARTITION BY folder, company_seq))
    USING (folder, company_seq))
SELECT company_seq, folder - 1 AS valid_from, lead(folder) OVER runs - 1 AS valid_to, plan_name,
  lag(plan_name) OVER runs AS previous_plan,
  enabled_state, license_count, pay_method, is_auto_pay, is_trial_active, contract_end_date
FROM (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY company_seq ORDER BY folder))
WINDOW runs AS (PARTITION BY company_seq ORDER BY folder)
