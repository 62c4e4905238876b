-- uses: current_companies
SELECT year(signup_date)::INT AS signup_year, count(*) AS companies, count(nullif(company_number, '')) AS with_number,
  ((2000 * with_number + companies) // nullif(2 * companies, 0)) / 10 AS number_pct
FROM current_companies GROUP BY 1
