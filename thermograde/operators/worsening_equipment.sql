-- Equipment whose latest inspection graded worse than the one before.
-- requires: equipment_view, reading_grades, defect_readings, graded_readings
WITH v AS (
  SELECT equipment_id, inspection_id, started_at, MIN(criticality_numeric) AS grade FROM graded_readings GROUP BY 1, 2, 3
), o AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY started_at DESC, inspection_id DESC) AS rn FROM v
)
SELECT l.equipment_id, l.inspection_id AS last_inspection_id, CAST(p.grade AS INTEGER) AS previous_grade,
       CAST(l.grade AS INTEGER) AS last_grade
FROM o l JOIN o p ON p.equipment_id = l.equipment_id AND p.rn = 2
WHERE l.rn = 1 AND l.grade < p.grade
