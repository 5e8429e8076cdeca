-- Equipment graded critical in two or more inspections.
-- requires: equipment_view, reading_grades, defect_readings, graded_readings
SELECT equipment_id, COUNT(DISTINCT inspection_id) AS inspections, MIN(started_at) AS first_at, MAX(started_at) AS last_at
FROM graded_readings WHERE criticality = 'CRITICAL' GROUP BY 1 HAVING COUNT(DISTINCT inspection_id) >= 2
