-- Sticker events per control point and the days between successive ones.
WITH e AS (SELECT DISTINCT id, control_point_id, installed_at FROM sticker_installation WHERE kind IN ('INSTALLATION', 'REPLACEMENT')),
g AS (SELECT control_point_id,
        (epoch_us(installed_at) - epoch_us(lag(installed_at) OVER (PARTITION BY control_point_id ORDER BY installed_at, id))) / 86400e6 AS gap
      FROM e)
SELECT control_point_id, COUNT(*) AS events, AVG(gap) AS mean_days_between, MAX(gap) AS max_days_between
FROM g GROUP BY 1
