-- uses: new_signups
SELECT week_start,
  (SELECT coalesce(sum(clicks), 0)::BIGINT FROM search_impressions WHERE data_date BETWEEN w.week_start
    AND w.week_start + 6) AS visits,
  (SELECT count(*) FROM new_signups n WHERE n.week_start = w.week_start) AS new_signups,
  week_start = '2026-11-12' AS is_latest
FROM (SELECT generate_series::DATE AS week_start
  FROM generate_series(DATE '2026-09-24', DATE '2026-11-12', INTERVAL 7 DAY)) w
