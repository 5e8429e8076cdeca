-- Live leaves of live plants not inspected within the given days before the date.
-- requires: equipment_view
WITH c AS (SELECT v.id, v.plant_id FROM equipment_view v JOIN plant p ON p.id = v.plant_id AND p.is_deleted = false
           WHERE v.is_container = false AND v.is_deleted = false),
l AS (SELECT equipment_id, MAX(started_at) AS last_inspected_at FROM inspection
      WHERE is_deleted = false AND status = 'COMPLETED' AND started_at < TIMESTAMP '{as_of}' + INTERVAL 1 DAY GROUP BY 1)
SELECT c.id AS equipment_id, c.plant_id, l.last_inspected_at
FROM c LEFT JOIN l ON l.equipment_id = c.id
WHERE l.last_inspected_at IS NULL OR l.last_inspected_at < TIMESTAMP '{as_of}' - INTERVAL {days} DAY
