-- uses: ledger_lines, report_accounts
SELECT company_code, paid_date, paid AS amount, vehicles, line_no
FROM ledger_lines
WHERE is_valid AND status = 'Complete' AND is_new = 'Y' AND pay_method IS DISTINCT FROM 'FREE' AND paid <> 0
  AND NOT contains(coalesce(company_name, ''), '테스트') AND company_code <> ''
  AND company_code NOT IN (SELECT company_code FROM report_accounts WHERE is_test)
QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY paid_date, coalesce(pay_time, ''), line_no) = 1
