-- uses: company_user_summary
SELECT count(*) AS companies, count(*) FILTER (admins = 0) AS without_admin, count(*)
  FILTER (admins = 1) AS with_one_admin,
  count(*) FILTER (admins >= 2) AS with_many_admins, count(*) FILTER (NOT has_member) AS without_active_member
FROM company_user_summary
