-- uses: newest_accounts
WITH paths AS (
  SELECT company_code, signup_device, lower(signup_device) AS path,
    regexp_replace(lower(signup_device), '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g') AS trimmed,
    CASE WHEN trimmed = 'direct' THEN 'direct' WHEN trimmed <> '' THEN 'not_set' END AS unmatched
  FROM newest_accounts)
SELECT company_code,
  coalesce(list_filter([
    ['구글', 'google'], ['네이버_블로그', 'naverblog'], ['네이버웍스', 'naverworks'], ['네이버', 'naver'],
    ['카카오웰', 'kakaowelcome'], ['카카오', 'kakao'], ['다우오피스', 'dowoffice'], ['kt비즈오피스', 'ktbizoffice'],
    ['뉴스와이어', 'newswire'], ['깃북', 'gitbook'], ['나무위키', 'namuwiki'], ['유튜브', 'youtube'],
    ['페이스북', 'facebook'], ['chatgpt', 'chatgpt'], ['perplexity', 'perplexity'], ['ppss', 'ppss'],
    ['teams', 'teams'], ['빙', 'bing'], ['네이트', 'nate'], ['스티비', 'stibe'], ['티스토리', 'tistory'],
    ['aos', 'android'], ['ios', 'ios']], lambda mark: contains(path, mark[1]))[1][2], unmatched) AS signup_source,
  coalesce(list_filter([
    ['자연검색', 'organic'], ['cpc', 'cpc'], ['aos|ios|웍스|블로그', 'referral'], ['페이스북|인스타|social', 'social'],
    ['referral', 'referral']], lambda mark: regexp_matches(path, mark[1]))[1][2], unmatched) AS signup_channel,
  nullif(regexp_extract(signup_device, '^[^_]+_[^_]+_[(]?([^)_]+)[)]?$', 1), '') AS signup_keyword,
  CASE WHEN unmatched IS NULL THEN 'unknown' WHEN contains(path, '앱') THEN 'app' ELSE 'pc' END AS device_class
FROM paths
