-- Non-null references that name no row of the referenced table.
SELECT 'inspection.equipment_id' AS reference, COUNT(*) AS refs, COUNT(*) FILTER (WHERE x.equipment_id NOT IN (SELECT id FROM equipment)) AS orphans FROM inspection x WHERE x.equipment_id IS NOT NULL
UNION ALL SELECT 'inspection.inspector_id', COUNT(*), COUNT(*) FILTER (WHERE x.inspector_id NOT IN (SELECT id FROM inspector)) FROM inspection x WHERE x.inspector_id IS NOT NULL
UNION ALL SELECT 'inspection_step.inspection_id', COUNT(*), COUNT(*) FILTER (WHERE x.inspection_id NOT IN (SELECT id FROM inspection)) FROM inspection_step x WHERE x.inspection_id IS NOT NULL
UNION ALL SELECT 'inspection_step.defect_id', COUNT(*), COUNT(*) FILTER (WHERE x.defect_id NOT IN (SELECT id FROM equipment_defect)) FROM inspection_step x WHERE x.defect_id IS NOT NULL
UNION ALL SELECT 'inspection_step.defect_type_id', COUNT(*), COUNT(*) FILTER (WHERE x.defect_type_id NOT IN (SELECT id FROM defect_type)) FROM inspection_step x WHERE x.defect_type_id IS NOT NULL
UNION ALL SELECT 'image.inspection_step_id', COUNT(*), COUNT(*) FILTER (WHERE x.inspection_step_id NOT IN (SELECT id FROM inspection_step)) FROM image x WHERE x.inspection_step_id IS NOT NULL
UNION ALL SELECT 'control_point.equipment_id', COUNT(*), COUNT(*) FILTER (WHERE x.equipment_id NOT IN (SELECT id FROM equipment)) FROM control_point x WHERE x.equipment_id IS NOT NULL
UNION ALL SELECT 'equipment.parent_id', COUNT(*), COUNT(*) FILTER (WHERE x.parent_id NOT IN (SELECT id FROM equipment)) FROM equipment x WHERE x.parent_id IS NOT NULL
UNION ALL SELECT 'equipment.facility_id', COUNT(*), COUNT(*) FILTER (WHERE x.facility_id NOT IN (SELECT id FROM facility)) FROM equipment x WHERE x.facility_id IS NOT NULL
UNION ALL SELECT 'facility.plant_id', COUNT(*), COUNT(*) FILTER (WHERE x.plant_id NOT IN (SELECT id FROM plant)) FROM facility x WHERE x.plant_id IS NOT NULL
UNION ALL SELECT 'sticker_installation.control_point_id', COUNT(*), COUNT(*) FILTER (WHERE x.control_point_id NOT IN (SELECT id FROM control_point)) FROM sticker_installation x WHERE x.control_point_id IS NOT NULL
UNION ALL SELECT 'sticker_installation.inspector_id', COUNT(*), COUNT(*) FILTER (WHERE x.inspector_id NOT IN (SELECT id FROM inspector)) FROM sticker_installation x WHERE x.inspector_id IS NOT NULL
UNION ALL SELECT 'work_log.inspector_id', COUNT(*), COUNT(*) FILTER (WHERE x.inspector_id NOT IN (SELECT id FROM inspector)) FROM work_log x WHERE x.inspector_id IS NOT NULL
UNION ALL SELECT 'work_log.plant_id', COUNT(*), COUNT(*) FILTER (WHERE x.plant_id NOT IN (SELECT id FROM plant)) FROM work_log x WHERE x.plant_id IS NOT NULL
UNION ALL SELECT 'equipment_defect.equipment_id', COUNT(*), COUNT(*) FILTER (WHERE x.equipment_id NOT IN (SELECT id FROM equipment)) FROM equipment_defect x WHERE x.equipment_id IS NOT NULL
