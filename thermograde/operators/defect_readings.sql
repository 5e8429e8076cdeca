-- Live readings of live inspections with a live registered defect and a known defect type.
-- requires: equipment_view
WITH s AS (SELECT DISTINCT * FROM inspection_step WHERE is_deleted = false AND defect_id IS NOT NULL)
SELECT s.id AS step_id, s.inspection_id, i.equipment_id, v.plant_id, s.defect_id, s.defect_type_id,
       v.facility_name || ' > ' || v.equipment_path AS full_equipment_name, dt.name AS defect_type_name,
       s.unit_name, d.unit_name AS defect_unit_name, i.started_at
FROM s
JOIN inspection i ON i.id = s.inspection_id AND i.is_deleted = false
JOIN equipment_defect d ON d.id = s.defect_id AND d.is_deleted = false
JOIN defect_type dt ON dt.id = s.defect_type_id
LEFT JOIN equipment_view v ON v.id = i.equipment_id
