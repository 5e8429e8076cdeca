-- Severe findings per hundred points inspected and their repairs, per plant and quarter.
-- requires: equipment_view, reading_grades, defect_readings, graded_readings
WITH p AS (
  SELECT plant_id, quarter, CAST(SUM(COALESCE(total_point_count, 0)) AS BIGINT) AS points
  FROM (SELECT DISTINCT equipment_id, CAST(date_trunc('quarter', started_at) AS DATE) AS quarter
        FROM inspection WHERE is_deleted = false) i
  JOIN equipment_view v ON v.id = i.equipment_id
  WHERE plant_id IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT plant_id, CAST(date_trunc('quarter', started_at) AS DATE) AS quarter, defect_id, MIN(started_at) AS first_at
  FROM graded_readings WHERE criticality IN ('CRITICAL', 'EMERGENCY') GROUP BY 1, 2, 3
), c AS (
  SELECT plant_id, quarter, COUNT(*) AS findings,
         COUNT(*) FILTER (d.status = 'RESOLVED' AND d.resolved_at >= first_at
                          AND d.resolved_at <= first_at + INTERVAL 30 DAY) AS repaired
  FROM f JOIN equipment_defect d ON d.id = f.defect_id GROUP BY 1, 2
)
SELECT p.plant_id, p.quarter, p.points, COALESCE(c.findings, 0) AS findings,
       100.0 * COALESCE(c.findings, 0)::DOUBLE / NULLIF(p.points, 0) AS findings_per_100_points,
       COALESCE(c.repaired, 0) AS repaired, c.repaired::DOUBLE / NULLIF(c.findings, 0) AS repaired_share
FROM p LEFT JOIN c ON c.plant_id = p.plant_id AND c.quarter = p.quarter
