-- uses: ledger_lines
SELECT line_no, file_name,
  CASE WHEN paid_date IS NULL THEN 'bad date' WHEN paid IS NULL
    THEN 'bad amount' ELSE 'bad vehicle count' END AS rejection,
  pay_date, amount, vehicle_count, company_code
FROM ledger_lines WHERE NOT is_valid
