-- uses: full_accounts, dedup_by_company_key, dedup_by_name_key
WITH accounts AS (SELECT * FROM full_accounts WHERE snapshot_date = '2026-11-18' AND NOT is_test),
judged AS (
  SELECT key_source, coalesce(k.is_excluded, false) AS by_key, coalesce(n.is_excluded, false) AS by_name,
    EXISTS (FROM accounts o WHERE o.name_norm = a.name_norm AND a.name_norm <> '' AND o.number_norm <> a.number_norm)
      AS other_number,
    EXISTS (FROM accounts o WHERE o.number_norm = a.number_norm AND o.name_norm <> a.name_norm
      AND a.name_norm <> '' AND o.name_norm <> '') AS other_name
  FROM accounts a
  JOIN dedup_by_company_key k USING (snapshot_date, company_code)
  JOIN dedup_by_name_key n USING (snapshot_date, company_code))
SELECT key_source, count(*) AS accounts, count(*) FILTER (by_key) AS excluded_by_key,
  count(*) FILTER (by_name) AS excluded_by_name, count(*) FILTER (by_name AND NOT by_key) AS restored,
  count(*) FILTER (by_key AND NOT by_name) AS newly_excluded,
  count(*) FILTER (other_number) AS same_name_other_number, count(*) FILTER (other_name) AS same_number_other_name
FROM judged GROUP BY key_source
