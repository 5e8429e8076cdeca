-- Open defects per plant at each month end up to the given date, by age.
-- requires: equipment_view
WITH months AS (
  SELECT CAST(m AS DATE) AS month FROM range(
    (SELECT date_trunc('month', MIN(detected_at)) FROM equipment_defect WHERE is_deleted = false),
    date_trunc('month', DATE '{as_of}') + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
), d AS (SELECT * FROM equipment_defect WHERE is_deleted = false)
SELECT v.plant_id, months.month, COUNT(*) AS open_defects,
  COUNT(*) FILTER (WHERE d.detected_at < CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 30 DAY) AS older_30,
  COUNT(*) FILTER (WHERE d.detected_at < CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 90 DAY) AS older_90,
  COUNT(*) FILTER (WHERE d.detected_at < CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 365 DAY) AS older_365
FROM months JOIN d ON d.detected_at < CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP)
  AND (CASE WHEN d.resolved_at IS NOT NULL THEN d.resolved_at >= CAST(months.month + INTERVAL 1 MONTH AS TIMESTAMP)
            ELSE d.status = 'DETECTED' END)
LEFT JOIN equipment_view v ON v.id = d.equipment_id
GROUP BY 1, 2
