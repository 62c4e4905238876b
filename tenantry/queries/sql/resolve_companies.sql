-- uses: report_accounts, account_logins
WITH RECURSIVE accounts AS (
  SELECT company_code, number_norm, name_norm, login_id
  FROM report_accounts LEFT JOIN account_logins USING (company_code) WHERE NOT is_test),
verdicts AS (
  SELECT company_code, prior_code FROM account_rulings
  WHERE verdict = 'same' AND company_code IN (SELECT company_code FROM accounts)
    AND prior_code IN (SELECT company_code FROM accounts)),
links(one, other) AS (
  SELECT a.company_code, b.company_code FROM accounts a JOIN accounts b USING (number_norm)
  UNION SELECT a.company_code, b.company_code FROM accounts a JOIN accounts b USING (name_norm, login_id)
    WHERE name_norm <> ''
  UNION SELECT company_code, prior_code FROM verdicts
  UNION SELECT prior_code, company_code FROM verdicts),
reach(company_code, root) AS (
  SELECT company_code, company_code FROM accounts WHERE company_code NOT IN (SELECT one FROM links WHERE other < one)
  UNION SELECT other, root FROM reach JOIN links ON one = company_code)
SELECT company_code, company_id, count(*) OVER (PARTITION BY company_id) AS account_count
FROM (SELECT company_code, min(root) AS company_id FROM reach GROUP BY 1)
