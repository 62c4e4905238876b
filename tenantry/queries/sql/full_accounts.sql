-- The loaded all-accounts feed with identity keys and test marks.
-- uses: loaded_snapshots, name_forms
SELECT *,
  coalesce(contains(company_code, '테스트') OR is_test_name OR number_norm = '0000000000', false) AS is_test,
  CASE WHEN number_norm IS NOT NULL THEN 'C:' || number_norm
       WHEN NOT is_generic AND name_norm <> '' THEN 'N:' || name_norm END AS company_key,
  CASE WHEN number_norm IS NOT NULL THEN 'corp_no' WHEN is_generic THEN 'none' ELSE 'name' END AS key_source
FROM (
  SELECT s.*, full_name_norm AS name_norm, coalesce(is_generic, false) AS is_generic, is_test_name,
    nullif(regexp_replace(corporate_number, '[^0-9]', '', 'g'), '') AS number_norm
  FROM loaded_snapshots s LEFT JOIN name_forms USING (company_name)
  WHERE feed = 'full')
