-- The real accounts of the report date with their company.
-- uses: report_accounts, resolve_companies
SELECT * FROM report_accounts JOIN resolve_companies USING (company_code)
