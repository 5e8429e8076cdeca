-- Live visits inside no shift of their inspector.
SELECT i.id AS inspection_id, i.inspector_id, i.started_at FROM inspection i
WHERE i.is_deleted = false AND NOT EXISTS (
  SELECT 1 FROM work_log w WHERE w.inspector_id = i.inspector_id AND w.started_at <= i.started_at AND i.started_at < w.completed_at)
