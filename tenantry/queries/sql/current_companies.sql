-- The current companies: the newest version of each, unless its first row has none.
SELECT *
FROM (SELECT *, first_value(updated_at) OVER (PARTITION BY company_seq ORDER BY dt) AS first_version FROM company_feed)
QUALIFY row_number() OVER (
  PARTITION BY company_seq ORDER BY CASE WHEN first_version IS NOT NULL THEN updated_at END DESC NULLS LAST, dt) = 1
