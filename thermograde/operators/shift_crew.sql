-- Per shift: sorted distinct crew names and positions (nulls last) and hours worked.
WITH m AS (
  SELECT id AS shift_id,
         unnest(CASE WHEN crew_ids IS NULL OR len(crew_ids) = 0 THEN [NULL::BIGINT] ELSE crew_ids END) AS member_id
  FROM work_log
), c AS (
  SELECT m.shift_id,
    list_concat(COALESCE(list_sort(list(DISTINCT i.full_name) FILTER (WHERE i.full_name IS NOT NULL)), []),
                CASE WHEN bool_or(i.full_name IS NULL) THEN [NULL::VARCHAR] ELSE [] END) AS full_names_minor,
    list_concat(COALESCE(list_sort(list(DISTINCT i.position) FILTER (WHERE i.position IS NOT NULL)), []),
                CASE WHEN bool_or(i.position IS NULL) THEN [NULL::VARCHAR] ELSE [] END) AS positions_minor
  FROM m LEFT JOIN inspector i ON i.id = m.member_id GROUP BY m.shift_id
)
SELECT w.id AS shift_id, w.inspector_id, w.started_at, w.completed_at, c.full_names_minor, c.positions_minor,
       epoch_us(w.completed_at) / 3.6e9 - epoch_us(w.started_at) / 3.6e9 AS work_hours
FROM work_log w LEFT JOIN c ON c.shift_id = w.id
