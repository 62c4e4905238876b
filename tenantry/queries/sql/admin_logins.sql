-- The current console logins from 2016 on.
SELECT *
FROM (SELECT *, first_value(updated_at) OVER (PARTITION BY login_id ORDER BY dt) AS first_version FROM login_feed
  WHERE feed = 'login_admin')
QUALIFY row_number() OVER (
  PARTITION BY login_id ORDER BY CASE WHEN first_version IS NOT NULL THEN updated_at END DESC NULLS LAST, dt) = 1
  AND created_at >= '2016-01-01'
