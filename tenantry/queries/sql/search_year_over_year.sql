-- uses: search_monthly_traffic
SELECT strftime(m.month, '%Y-%m') AS year_month, m.clicks, m.impressions, m.ctr, m.avg_position,
  p.clicks AS clicks_prev_year, p.impressions AS impressions_prev_year, p.ctr AS ctr_prev_year,
  (m.clicks - p.clicks) / nullif(p.clicks, 0) AS clicks_yoy,
  (m.impressions - p.impressions) / nullif(p.impressions, 0) AS impressions_yoy, m.ctr - p.ctr AS ctr_delta
FROM search_monthly_traffic m LEFT JOIN search_monthly_traffic p ON p.month = m.month - INTERVAL 1 YEAR
