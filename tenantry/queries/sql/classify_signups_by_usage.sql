-- uses: usage_classes
SELECT * EXCLUDE (snapshot_date) FROM usage_classes WHERE snapshot_date = '2026-10-15'
