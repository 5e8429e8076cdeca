-- Open defects whose (equipment, unit) pair is registered more than once.
WITH o AS (
  SELECT id, equipment_id, unit_name FROM equipment_defect
  WHERE is_deleted = false AND status = 'DETECTED' AND equipment_id IS NOT NULL AND unit_name IS NOT NULL
), g AS (
  SELECT equipment_id, unit_name, COUNT(*) AS n FROM o GROUP BY 1, 2 HAVING COUNT(*) > 1
)
SELECT o.id AS defect_id, o.equipment_id, o.unit_name, g.n AS group_size
FROM o JOIN g ON g.equipment_id = o.equipment_id AND g.unit_name = o.unit_name
