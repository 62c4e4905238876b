-- Quartiles are exact here, as the report's sketch is on small data.
-- uses: company_profile
SELECT plan_level, plan_name, count(*) AS companies, count(*) FILTER (is_trial_active) AS trial_companies,
  count(*) FILTER (pay_method = 'FREE') AS method_free, count(*) FILTER (pay_method = 'CARD') AS method_card,
  count(*) FILTER (pay_method = 'TRANS') AS method_trans,
  min(license_count) AS seats_min, quantile_disc(license_count, 0.25) AS seats_q1,
  quantile_disc(license_count, 0.5) AS seats_median, quantile_disc(license_count, 0.75) AS seats_q3,
    max(license_count) AS seats_max
FROM company_profile GROUP BY 1, 2
