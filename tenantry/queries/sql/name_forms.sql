-- Comparable forms of every company name. DuckDB has no NFKC, so full-width ASCII and the company sign
-- are mapped by hand before NFC; other compatibility characters are not covered.
SELECT company_name,
  regexp_replace(regexp_replace(folded, '\(주\)|\(유\)|\(재\)|\(사\)|주식회사|유한회사|유한책임회사|재단법인|사단법인|농업회사법인|영어조합법인', '', 'g'),
    '[\s\p{Z}\x0B\x85]', '', 'g') AS name_norm,
  regexp_replace(regexp_replace(folded, '\(주\)|\(유\)|\(재\)|\(사\)|주식회사|유한회사|유한책임회사|재단법인|사단법인|농업회사법인|영어조합법인|영농조합법인', '',
    'g'),
    '[\s\p{Z}\x0B\x85]', '', 'g') AS full_name_norm,
  regexp_replace(regexp_replace(folded, '\(주\)|\(유\)|주식회사|유한회사', '', 'g'), '[\s\p{Z}\x0B\x85]', '', 'g')
    IN ('개인택시', '개인화물', '개별화물', '개인', '무', '없음', '미정', 'null', 'none', '1', '-', '.') AS is_generic,
  contains(regexp_replace(folded, '[\s\p{Z}\x0B\x85]', '', 'g'), '테스트') AS is_test_name
FROM (
  SELECT company_name, lower(nfc_normalize(translate(replace(company_name, '㈜', '(주)'),
    (SELECT string_agg(chr(65248 + range::INT), '' ORDER BY range) FROM range(33, 127)),
    (SELECT string_agg(chr(range::INT), '' ORDER BY range) FROM range(33, 127))))) AS folded
  FROM (SELECT company_name FROM account_snapshots UNION SELECT company_name FROM company_feed)
  WHERE company_name IS NOT NULL)
