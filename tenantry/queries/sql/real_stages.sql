-- All that is known about each company that is not a test.
-- uses: adoption_stages, company_profile, company_milestones, company_user_summary, nth_trip_dates
SELECT * FROM adoption_stages JOIN company_profile USING (company_seq) JOIN company_milestones USING (company_seq)
JOIN company_user_summary USING (company_seq) JOIN nth_trip_dates USING (company_seq)
WHERE NOT is_test
