-- Live equipment whose sticker tripped after its last renewal.
-- requires: equipment_view, reading_grades
WITH n AS (
  SELECT c.equipment_id, MAX(s.installed_at) AS last_renewed_at
  FROM sticker_installation s JOIN control_point c ON c.id = s.control_point_id
  WHERE c.is_deleted = false AND s.kind IN ('INSTALLATION', 'REPLACEMENT') GROUP BY 1
)
SELECT i.equipment_id, v.plant_id, COUNT(DISTINCT s.id) AS tripped, MIN(s.started_at) AS first_tripped_at, n.last_renewed_at
FROM reading_grades g
JOIN inspection_step s ON s.id = g.step_id
JOIN inspection i ON i.id = g.inspection_id
JOIN equipment e ON e.id = i.equipment_id AND e.is_deleted = false
LEFT JOIN equipment_view v ON v.id = e.id
LEFT JOIN n ON n.equipment_id = e.id
WHERE g.criticality_sticker_numeric = 2 AND s.is_sticker_present
  AND (n.last_renewed_at IS NULL OR s.started_at > n.last_renewed_at)
GROUP BY i.equipment_id, v.plant_id, n.last_renewed_at
