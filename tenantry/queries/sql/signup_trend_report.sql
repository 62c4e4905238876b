-- uses: signup_trends
SELECT * EXCLUDE (snapshot_date) FROM signup_trends WHERE snapshot_date = '2026-10-15'
