-- uses: dated_trips
SELECT count(*) AS total_rows, count(*) FILTER (merge_parent_seq > 0) AS child_rows,
  count(*) FILTER (is_merge_parent) AS parent_rows,
  count(*) FILTER (merge_parent_seq > 0 AND parent_id IS NULL) AS orphan_child_rows,
  count(*) FILTER (overlap_state = 'REJECT') AS overlap_reject_rows, count(*)
    FILTER (overlap_state = 'OWN') AS overlap_own_rows
FROM dated_trips LEFT JOIN (SELECT trip_id AS parent_id FROM dated_trips) ON parent_id = merge_parent_seq
