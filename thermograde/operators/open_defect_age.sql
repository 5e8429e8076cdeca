-- Open defects as of a date: age and readings so far.
WITH d AS (SELECT * FROM equipment_defect WHERE is_deleted = false AND status = 'DETECTED'
           AND detected_at < TIMESTAMP '{as_of}' + INTERVAL 1 DAY),
r AS (SELECT s.defect_id, COUNT(DISTINCT s.id) AS readings, MAX(s.started_at) AS last_read_at
      FROM inspection_step s JOIN inspection i ON i.id = s.inspection_id AND i.is_deleted = false
      WHERE s.is_deleted = false AND s.started_at < TIMESTAMP '{as_of}' + INTERVAL 1 DAY GROUP BY 1)
SELECT d.id AS defect_id, d.equipment_id, d.unit_name,
       CAST(DATE '{as_of}' - CAST(d.detected_at AS DATE) AS INTEGER) AS age_days,
       CAST(COALESCE(r.readings, 0) AS BIGINT) AS readings, r.last_read_at
FROM d LEFT JOIN r ON r.defect_id = d.id
