-- The loaded 90-day feed with names, overrides and test marks.
-- uses: loaded_snapshots, name_forms
SELECT s.*, n.name_norm, o.manual_override, coalesce(user_count = 0, false) AS is_withdrawn,
  coalesce(manual_override = 'test' OR contains(s.company_code, '테스트') OR is_test_name, false) AS is_test
FROM loaded_snapshots s
LEFT JOIN name_forms n USING (company_name)
LEFT JOIN (
  SELECT company_code, arg_max(verdict, line_no) AS manual_override
  FROM account_rulings WHERE verdict IN ('test', 'exclude', 'keep') GROUP BY ALL) o USING (company_code)
WHERE feed = 'recent'
