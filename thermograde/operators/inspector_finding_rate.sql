-- Severe findings per hundred graded readings, per lead inspector and month.
-- requires: equipment_view, reading_grades, defect_readings
WITH g AS (
  SELECT i.inspector_id, date_trunc('month', r.started_at)::DATE AS month, gr.criticality_numeric
  FROM defect_readings r JOIN reading_grades gr ON gr.step_id = r.step_id JOIN inspection i ON i.id = r.inspection_id
)
SELECT inspector_id, month, COUNT(*) AS readings, COUNT(*) FILTER (WHERE criticality_numeric <= 2) AS severe,
       COUNT(*) FILTER (WHERE criticality_numeric <= 2) * 100.0 / COUNT(*) AS severe_per_100
FROM g GROUP BY 1, 2
