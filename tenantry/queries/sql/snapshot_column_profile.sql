-- uses: loaded_snapshots
WITH cells AS (
  UNPIVOT (
    SELECT feed, snapshot_date, {
      'shown': COLUMNS(* EXCLUDE (feed, snapshot_date))::VARCHAR,
      'is_number': typeof(COLUMNS(* EXCLUDE (feed, snapshot_date))) = 'BIGINT'}
    FROM (SELECT * EXCLUDE (dt, plan, plan_detail, is_paid, seats) FROM loaded_snapshots))
  ON COLUMNS(* EXCLUDE (feed, snapshot_date)) INTO NAME column_name VALUE cell),
frequencies AS (
  SELECT feed, snapshot_date, column_name, cell.shown AS shown,
    CASE WHEN cell.is_number THEN try_cast(cell.shown AS BIGINT) END AS number, count(*) AS times
  FROM cells GROUP BY ALL)
SELECT feed, snapshot_date, column_name, sum(times)::BIGINT AS row_count,
  sum(if(shown IS NULL, times, 0))::BIGINT AS null_rows,
  sum(if(regexp_full_match(shown, '[\s\p{Z}\x0B\x85]*'), times, 0))::BIGINT AS blank_rows,
  count(shown) AS distinct_values,
  any_value(shown ORDER BY number, shown) AS min_value, any_value(shown ORDER BY number DESC, shown DESC) AS max_value,
  any_value(shown ORDER BY times DESC, number, shown) AS top_value, max(if(shown IS NULL, 0, times)) AS top_rows
FROM frequencies GROUP BY ALL
