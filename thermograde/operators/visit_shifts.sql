-- Each live visit with every shift of its inspector that contains its start.
SELECT i.id AS inspection_id, w.id AS shift_id
FROM inspection i
LEFT JOIN work_log w ON w.inspector_id = i.inspector_id AND w.started_at <= i.started_at AND i.started_at < w.completed_at
WHERE i.is_deleted = false
