-- uses: dated_trips
SELECT purpose_code, count(*) AS row_count, count(DISTINCT company_seq) AS companies FROM dated_trips
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 40
