-- The dated trips that count.
-- uses: dated_trips
SELECT * FROM dated_trips
WHERE NOT is_deleted AND (merge_parent_seq IS NULL OR merge_parent_seq = 0) AND overlap_state IS DISTINCT FROM 'REJECT'
