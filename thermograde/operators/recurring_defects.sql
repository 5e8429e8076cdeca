-- Defects registered after an earlier defect of the same unit was resolved.
WITH d AS (SELECT * FROM equipment_defect WHERE is_deleted = false AND unit_name IS NOT NULL),
c AS (
  SELECT n.id AS defect_id, n.equipment_id, n.unit_name, p.id AS previous_defect_id, n.detected_at, p.resolved_at,
         row_number() OVER (PARTITION BY n.id ORDER BY p.resolved_at DESC, p.id DESC) AS rn
  FROM d n JOIN d p ON p.equipment_id = n.equipment_id AND p.unit_name = n.unit_name AND p.id <> n.id
       AND p.status = 'RESOLVED' AND p.resolved_at IS NOT NULL AND n.detected_at > p.resolved_at
)
SELECT defect_id, equipment_id, unit_name, previous_defect_id,
       CAST(floor((epoch_us(detected_at) - epoch_us(resolved_at)) / 86400e6) AS INTEGER) AS days_after
FROM c WHERE rn = 1
