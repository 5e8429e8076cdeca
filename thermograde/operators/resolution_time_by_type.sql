-- Time open of resolved defects per defect type of their readings.
WITH d AS (SELECT id, (epoch_us(resolved_at) - epoch_us(detected_at)) / 86400e6 AS days FROM equipment_defect
           WHERE is_deleted = false AND status = 'RESOLVED' AND detected_at IS NOT NULL AND resolved_at IS NOT NULL),
t AS (SELECT DISTINCT s.defect_id, s.defect_type_id FROM inspection_step s
      JOIN inspection i ON i.id = s.inspection_id AND i.is_deleted = false
      WHERE s.is_deleted = false AND s.defect_type_id IS NOT NULL)
SELECT t.defect_type_id, COUNT(DISTINCT d.id) AS defects, AVG(d.days) AS mean_days, MAX(d.days) AS max_days
FROM t JOIN d ON d.id = t.defect_id GROUP BY 1
