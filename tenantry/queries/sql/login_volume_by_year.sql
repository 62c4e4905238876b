-- uses: admin_logins, app_logins
SELECT feed, year(created_at)::INT AS login_year, count(*) AS row_count
FROM (FROM admin_logins UNION ALL BY NAME FROM app_logins) GROUP BY 1, 2
