-- uses: admin_logins
SELECT CASE WHEN referer LIKE 'http://%' OR referer LIKE 'https://%'
  THEN nullif(split_part(referer, '/', 3), '') END AS host,
  count(*) AS row_count, count(*) FILTER (regexp_matches(referer, '[?&]')) AS with_params,
  count(*) FILTER (regexp_matches(referer, '@|token|email|passwd|pwd|key=')) AS looks_sensitive
FROM admin_logins WHERE referer IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 30
