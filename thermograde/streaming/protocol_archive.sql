-- Critical and emergency readings per plant and calendar month; a visit at midnight on the 1st counts in both months.
-- requires: equipment_view, reading_grades
WITH f AS (
  SELECT v.plant_id, i.equipment_id, g.criticality,
         unnest(list_distinct([date_trunc('month', i.started_at), date_trunc('month', i.started_at - INTERVAL 1 MICROSECOND)])) AS month
  FROM reading_grades g
  JOIN inspection i ON i.id = g.inspection_id
  JOIN equipment_defect d ON d.id = g.defect_id AND d.is_deleted = false
  JOIN equipment_view v ON v.id = i.equipment_id
  WHERE v.plant_id IN (SELECT id FROM plant) AND g.criticality IN ('CRITICAL', 'EMERGENCY')
)
SELECT plant_id, CAST(month AS DATE) AS month, COUNT(*) AS findings,
       COUNT(*) FILTER (WHERE criticality = 'CRITICAL') AS critical,
       COUNT(*) FILTER (WHERE criticality = 'EMERGENCY') AS emergency, COUNT(DISTINCT equipment_id) AS equipment
FROM f GROUP BY 1, 2
