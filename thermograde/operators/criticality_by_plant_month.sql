-- Graded readings per plant, month and criticality.
-- requires: equipment_view, reading_grades, defect_readings, graded_readings
SELECT plant_id, date_trunc('month', started_at)::DATE AS month, criticality,
       COUNT(DISTINCT step_id) AS readings, COUNT(DISTINCT equipment_id) AS equipment, MAX(t_over_max_excess) AS max_excess
FROM graded_readings GROUP BY 1, 2, 3
