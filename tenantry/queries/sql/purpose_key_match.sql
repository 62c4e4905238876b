-- uses: dated_trips, current_setups
SELECT count(*) AS total_rows, count(*) FILTER (list_contains(codes, purpose_code)) AS match_by_code,
  count(*) FILTER (list_contains(kinds, purpose_code)) AS match_by_type,
  count(*) FILTER (list_contains(labels, purpose_code)) AS match_by_name, count(known_code) AS match_by_code_only
FROM dated_trips
LEFT JOIN (
  SELECT company_seq, list(purpose_code) AS codes, list(purpose_type) AS kinds, list(purpose_name) AS labels
  FROM current_setups WHERE feed = 'purpose' GROUP BY 1) USING (company_seq)
LEFT JOIN (SELECT DISTINCT purpose_code AS known_code FROM current_setups WHERE feed = 'purpose')
  ON known_code = purpose_code
WHERE purpose_code IS NOT NULL
