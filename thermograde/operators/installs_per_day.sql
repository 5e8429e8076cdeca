-- Stickers installed per day and inspector name.
WITH r AS (SELECT DISTINCT * FROM sticker_installation)
SELECT CAST(r.installed_at AS DATE) AS day, i.full_name,
       CAST(SUM(CASE WHEN r.kind = 'INSTALLATION' THEN r.count ELSE 0 END) AS BIGINT) AS montage
FROM r JOIN control_point c ON c.id = r.control_point_id AND c.is_deleted = false
JOIN inspector i ON i.id = r.inspector_id
GROUP BY 1, 2
