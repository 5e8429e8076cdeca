-- Per inspector and day: shifts, hours, completed inspections, readings and stickers installed.
WITH sh AS (
  SELECT inspector_id, CAST(started_at AS DATE) AS day, COUNT(*) AS shifts,
         SUM((epoch_us(completed_at) - epoch_us(started_at)) / 3.6e9) AS hours
  FROM work_log GROUP BY 1, 2),
ins AS (
  SELECT i.inspector_id, CAST(i.started_at AS DATE) AS day, COUNT(DISTINCT i.id) AS inspections, COUNT(DISTINCT s.id) AS readings
  FROM inspection i LEFT JOIN inspection_step s ON s.inspection_id = i.id AND s.is_deleted = false
  WHERE i.is_deleted = false AND i.status = 'COMPLETED' GROUP BY 1, 2),
mo AS (
  SELECT r.inspector_id, CAST(r.installed_at AS DATE) AS day, SUM(r.count) FILTER (WHERE r.kind = 'INSTALLATION' AND c.id IS NOT NULL) AS montage
  FROM (SELECT DISTINCT * FROM sticker_installation) r LEFT JOIN control_point c ON c.id = r.control_point_id AND c.is_deleted = false
  GROUP BY 1, 2),
k AS (SELECT inspector_id, day FROM sh UNION SELECT inspector_id, day FROM ins UNION SELECT inspector_id, day FROM mo)
SELECT k.inspector_id, k.day, CAST(COALESCE(sh.shifts, 0) AS BIGINT) AS shifts, sh.hours,
       CAST(COALESCE(ins.inspections, 0) AS BIGINT) AS inspections, CAST(COALESCE(ins.readings, 0) AS BIGINT) AS readings,
       CAST(COALESCE(mo.montage, 0) AS BIGINT) AS montage
FROM k LEFT JOIN sh USING (inspector_id, day) LEFT JOIN ins USING (inspector_id, day) LEFT JOIN mo USING (inspector_id, day)
