-- Per defect type: readings per criticality and excess statistics.
-- requires: reading_grades
WITH g AS (SELECT g.*, s.defect_type_id FROM reading_grades g
           JOIN (SELECT DISTINCT id, defect_type_id FROM inspection_step) s ON s.id = g.step_id)
SELECT defect_type_id, COUNT(DISTINCT step_id) AS readings,
       COUNT(DISTINCT step_id) FILTER (WHERE criticality = 'CRITICAL') AS critical,
       COUNT(DISTINCT step_id) FILTER (WHERE criticality = 'EMERGENCY') AS emergency,
       COUNT(DISTINCT step_id) FILTER (WHERE criticality = 'DEVELOPING') AS developing,
       AVG(t_over_max_excess) AS mean_excess, MAX(t_over_max_excess) AS max_excess
FROM g GROUP BY 1
