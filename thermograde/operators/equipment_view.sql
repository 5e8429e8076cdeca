-- One row per equipment node with plant, facility, path, depth and control point totals.
WITH RECURSIVE chain AS (
  SELECT id, name AS equipment_path, 1 AS equipment_depth
  FROM equipment WHERE parent_id IS NULL
  UNION ALL
  SELECT e.id, c.equipment_path || ' > ' || e.name, c.equipment_depth + 1
  FROM equipment e JOIN chain c ON e.parent_id = c.id
),
cp AS (
  SELECT equipment_id, CAST(SUM(point_count) AS BIGINT) AS total_point_count,
         CAST(SUM(sticker_count) AS BIGINT) AS total_sticker_count
  FROM control_point WHERE is_deleted = false GROUP BY equipment_id
)
SELECT e.id, e.name, f.plant_id, p.name AS plant_name, f.name AS facility_name,
       c.equipment_path, CAST(c.equipment_depth AS INTEGER) AS equipment_depth,
       e.equipment_type_name, e.is_container, e.is_deleted,
       cp.total_point_count, cp.total_sticker_count
FROM equipment e
LEFT JOIN chain c ON c.id = e.id
LEFT JOIN facility f ON f.id = e.facility_id
LEFT JOIN plant p ON p.id = f.plant_id
LEFT JOIN cp ON cp.equipment_id = e.id
