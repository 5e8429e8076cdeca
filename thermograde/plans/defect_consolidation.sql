-- Open defects of a unit that are merged into its oldest one.
-- requires: duplicate_defects
WITH k AS (
  SELECT g.*, first_value(g.defect_id) OVER (PARTITION BY g.equipment_id, g.unit_name ORDER BY d.detected_at, d.id) AS kept_defect_id
  FROM duplicate_defects g JOIN equipment_defect d ON d.id = g.defect_id
)
SELECT defect_id, kept_defect_id, equipment_id, unit_name,
       (SELECT COUNT(DISTINCT s.id) FROM inspection_step s WHERE s.defect_id = k.defect_id) AS readings_moved
FROM k WHERE defect_id <> kept_defect_id
