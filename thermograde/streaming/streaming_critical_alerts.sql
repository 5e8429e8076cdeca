-- Final alerts: per defect, its earliest critical reading.
-- requires: reading_grades
WITH s AS (SELECT DISTINCT id, started_at FROM inspection_step)
SELECT defect_id, step_id, read_at, t_over_max_excess FROM (
  SELECT g.defect_id, g.step_id, s.started_at AS read_at, g.t_over_max_excess,
         row_number() OVER (PARTITION BY g.defect_id ORDER BY s.started_at, g.step_id) AS rn
  FROM reading_grades g JOIN s ON s.id = g.step_id
  WHERE g.criticality = 'CRITICAL' AND g.defect_id IS NOT NULL
) WHERE rn = 1
