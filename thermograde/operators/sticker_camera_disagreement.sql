-- Per defect type: readings where sticker and camera disagree, or agree, on a reached limit.
-- requires: reading_grades
WITH g AS (SELECT g.*, s.defect_type_id, s.is_sticker_present FROM reading_grades g
           JOIN (SELECT DISTINCT id, defect_type_id, is_sticker_present FROM inspection_step) s ON s.id = g.step_id)
SELECT defect_type_id, COUNT(DISTINCT step_id) AS readings,
  COUNT(DISTINCT step_id) FILTER (WHERE criticality_sticker_numeric = 2 AND criticality_load_numeric = 3) AS sticker_only,
  COUNT(DISTINCT step_id) FILTER (WHERE criticality_load_numeric <= 2 AND criticality_sticker_numeric = 3 AND is_sticker_present) AS camera_only,
  COUNT(DISTINCT step_id) FILTER (WHERE criticality_load_numeric <= 2 AND criticality_sticker_numeric <= 2) AS both
FROM g GROUP BY 1
