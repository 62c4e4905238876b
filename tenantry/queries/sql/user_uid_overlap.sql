-- uses: admin_logins, app_logins, dated_trips
SELECT (SELECT count(DISTINCT user_uid) FROM admin_logins) AS admin_uids,
  (SELECT count(DISTINCT user_uid) FROM app_logins) AS app_uids,
  (SELECT count(user_uid) FROM (SELECT user_uid FROM admin_logins INTERSECT SELECT user_uid FROM app_logins))
    AS both_uids,
  (SELECT count(user_uid) FROM (SELECT user_uid FROM app_logins EXCEPT SELECT user_uid FROM dated_trips))
    AS app_uids_without_trip
