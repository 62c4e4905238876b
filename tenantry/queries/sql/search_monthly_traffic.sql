SELECT date_trunc('month', data_date)::DATE AS month, sum(s.clicks)::BIGINT AS clicks,
  sum(s.impressions)::BIGINT AS impressions, sum(s.clicks) / nullif(sum(s.impressions), 0) AS ctr,
  sum(sum_position) / nullif(sum(s.impressions), 0) AS avg_position
FROM search_impressions s GROUP BY 1
