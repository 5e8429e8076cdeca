-- Distinct equipment of live inspections in the period.
SELECT DISTINCT equipment_id FROM inspection WHERE is_deleted = false
  AND started_at >= TIMESTAMP '{period_start}' AND started_at < TIMESTAMP '{period_end}' + INTERVAL 1 DAY
