-- Share of each plant's live leaves inspected (live, completed) in the period.
-- requires: equipment_view
WITH l AS (SELECT id, plant_id FROM equipment_view WHERE is_container = false AND is_deleted = false AND plant_id IS NOT NULL),
seen AS (SELECT DISTINCT equipment_id FROM inspection WHERE is_deleted = false AND status = 'COMPLETED'
         AND started_at >= TIMESTAMP '{period_start}' AND started_at < TIMESTAMP '{period_end}' + INTERVAL 1 DAY)
SELECT l.plant_id, COUNT(*) AS live_leaves, COUNT(seen.equipment_id) AS inspected,
       COUNT(seen.equipment_id) / COUNT(*) AS ratio
FROM l LEFT JOIN seen ON seen.equipment_id = l.id GROUP BY l.plant_id
