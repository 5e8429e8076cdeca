-- Per container: non-container descendants at any depth and their point and sticker sums.
-- requires: equipment_view
WITH RECURSIVE up(descendant, ancestor) AS (
  SELECT id, parent_id FROM equipment WHERE parent_id IS NOT NULL
  UNION
  SELECT u.descendant, e.parent_id FROM up u JOIN equipment e ON e.id = u.ancestor WHERE e.parent_id IS NOT NULL
),
leaf AS (
  SELECT u.ancestor, v.total_point_count, v.total_sticker_count
  FROM up u JOIN equipment_view v ON v.id = u.descendant AND v.is_container = false
)
SELECT e.id, CAST(COUNT(l.ancestor) AS BIGINT) AS leaf_count,
       CAST(COALESCE(SUM(l.total_point_count), 0) AS BIGINT) AS point_total,
       CAST(COALESCE(SUM(l.total_sticker_count), 0) AS BIGINT) AS sticker_total
FROM equipment e LEFT JOIN leaf l ON l.ancestor = e.id
WHERE e.is_container = true
GROUP BY e.id
