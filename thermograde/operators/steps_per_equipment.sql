-- Live readings of live completed inspections of the period, per equipment.
WITH i AS (
  SELECT id, equipment_id FROM inspection WHERE is_deleted = false AND status = 'COMPLETED'
    AND started_at >= TIMESTAMP '{period_start}' AND started_at < TIMESTAMP '{period_end}' + INTERVAL 1 DAY
)
SELECT i.equipment_id, COUNT(DISTINCT s.id) AS inspection
FROM i LEFT JOIN inspection_step s ON s.inspection_id = i.id AND s.is_deleted = false
GROUP BY i.equipment_id
