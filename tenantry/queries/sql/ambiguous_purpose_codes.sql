-- uses: current_setups
SELECT purpose_code, count(DISTINCT purpose_name) AS distinct_names, count(DISTINCT company_seq) AS companies,
  array_to_string(list_sort(list_distinct(list(purpose_name)))[:8], '|') AS sample_names
FROM current_setups WHERE feed = 'purpose'
GROUP BY 1 HAVING distinct_names > 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 30
