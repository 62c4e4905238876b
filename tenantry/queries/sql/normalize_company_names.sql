-- uses: name_forms
SELECT * FROM name_forms WHERE company_name IN (SELECT company_name FROM account_snapshots)
