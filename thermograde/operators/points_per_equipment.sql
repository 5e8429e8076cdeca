-- Measuring points per equipment over its live control points.
SELECT equipment_id, CAST(SUM(point_count) AS BIGINT) AS point_count
FROM control_point WHERE is_deleted = false GROUP BY equipment_id
