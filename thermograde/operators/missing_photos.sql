-- Per plant and month: defect readings without usable visual, thermal or any photo.
-- requires: equipment_view, defect_readings
WITH u AS (SELECT inspection_step_id AS step_id, bool_or(image_type = 'VISUAL') AS hv, bool_or(image_type = 'THERMAL') AS ht
           FROM image WHERE is_deleted = false AND original_file_name IS NOT NULL AND original_file_name NOT LIKE '%CCD%'
           GROUP BY 1)
SELECT r.plant_id, date_trunc('month', r.started_at)::DATE AS month, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE NOT COALESCE(u.hv, false)) AS no_visual,
       COUNT(*) FILTER (WHERE NOT COALESCE(u.ht, false)) AS no_thermal,
       COUNT(*) FILTER (WHERE NOT COALESCE(u.hv, false) AND NOT COALESCE(u.ht, false)) AS no_images
FROM defect_readings r LEFT JOIN u ON u.step_id = r.step_id GROUP BY 1, 2
