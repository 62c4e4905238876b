-- uses: search_page_daily, search_year_over_year
SELECT data_date, year_month, url, country, device, d.clicks, d.impressions, d.ctr, d.avg_position,
  clicks_prev_year, impressions_prev_year, clicks_yoy, impressions_yoy, ctr_prev_year, ctr_delta
FROM search_page_daily d LEFT JOIN search_year_over_year ON year_month = strftime(data_date, '%Y-%m')
