-- Per graded equipment: its latest reading's grade.
-- requires: equipment_view, reading_grades, defect_readings, graded_readings
SELECT equipment_id, last_step_id, last_read_at, criticality, t_over_max_excess, readings FROM (
  SELECT equipment_id, step_id AS last_step_id, step_started_at AS last_read_at, criticality, t_over_max_excess,
         COUNT(*) OVER (PARTITION BY equipment_id) AS readings,
         row_number() OVER (PARTITION BY equipment_id ORDER BY step_started_at DESC, step_id DESC) AS rn
  FROM graded_readings
) WHERE rn = 1
