-- The first row of each app login from 2016 on.
SELECT * FROM login_feed WHERE feed = 'login_app'
QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY dt) = 1 AND created_at >= '2016-01-01'
