-- Per plant and load band: graded readings and unknown loads.
-- requires: equipment_view, reading_grades, defect_readings, graded_readings
SELECT plant_id, load_factor_range, COUNT(*) AS readings, COUNT(*) FILTER (WHERE load_factor IS NULL) AS unknown_load
FROM graded_readings GROUP BY 1, 2
