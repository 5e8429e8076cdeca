-- Stickers installed on live control points in the period, per equipment.
WITH r AS (SELECT DISTINCT * FROM sticker_installation
           WHERE installed_at >= TIMESTAMP '{period_start}' AND installed_at < TIMESTAMP '{period_end}' + INTERVAL 1 DAY)
SELECT c.equipment_id, CAST(SUM(CASE WHEN r.kind = 'INSTALLATION' THEN r.count ELSE 0 END) AS BIGINT) AS montage
FROM r JOIN control_point c ON c.id = r.control_point_id AND c.is_deleted = false
GROUP BY c.equipment_id
