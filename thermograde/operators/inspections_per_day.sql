-- Completed inspections and the points they cover, per day and inspector.
WITH p AS (SELECT equipment_id, SUM(point_count) AS pc FROM control_point WHERE is_deleted = false GROUP BY 1)
SELECT CAST(i.started_at AS DATE) AS day, i.inspector_id, COUNT(*) AS completed_inspections,
       CAST(COALESCE(SUM(p.pc), 0) AS BIGINT) AS control_points
FROM inspection i LEFT JOIN p ON p.equipment_id = i.equipment_id
WHERE i.is_deleted = false AND i.status = 'COMPLETED'
GROUP BY 1, 2
