-- Service totals per plant and month, fleet-wide.
-- requires: equipment_view
WITH r AS (
  SELECT v.plant_id, date_trunc('month', i.started_at)::DATE AS month, COUNT(DISTINCT s.id) AS inspection
  FROM inspection i JOIN inspection_step s ON s.inspection_id = i.id AND s.is_deleted = false
  JOIN equipment_view v ON v.id = i.equipment_id
  WHERE i.is_deleted = false AND i.status = 'COMPLETED' GROUP BY 1, 2),
m AS (
  SELECT v.plant_id, date_trunc('month', x.installed_at)::DATE AS month, SUM(x.count) AS montage
  FROM (SELECT DISTINCT * FROM sticker_installation) x
  JOIN control_point c ON c.id = x.control_point_id AND c.is_deleted = false
  JOIN equipment_view v ON v.id = c.equipment_id
  WHERE x.kind = 'INSTALLATION' GROUP BY 1, 2)
SELECT COALESCE(r.plant_id, m.plant_id) AS plant_id, COALESCE(r.month, m.month) AS month,
       CAST(COALESCE(r.inspection, 0) AS BIGINT) AS inspection, CAST(COALESCE(m.montage, 0) AS BIGINT) AS montage
FROM r FULL JOIN m ON r.plant_id IS NOT DISTINCT FROM m.plant_id AND r.month = m.month
