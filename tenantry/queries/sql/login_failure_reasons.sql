-- uses: admin_logins
SELECT error_message, count(*) AS row_count, count(DISTINCT company_seq) AS companies
FROM admin_logins WHERE NOT is_success
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 30
