-- Fleet-wide daily workload.
WITH v AS (SELECT CAST(started_at AS DATE) AS day, COUNT(*) AS visits, COUNT(*) FILTER (WHERE status = 'COMPLETED') AS completed
           FROM inspection WHERE is_deleted = false GROUP BY 1),
r AS (SELECT CAST(started_at AS DATE) AS day, COUNT(DISTINCT id) AS readings FROM inspection_step WHERE is_deleted = false GROUP BY 1),
m AS (SELECT CAST(installed_at AS DATE) AS day, SUM(count) AS montage
      FROM (SELECT DISTINCT * FROM sticker_installation) WHERE kind = 'INSTALLATION' GROUP BY 1),
s AS (SELECT CAST(started_at AS DATE) AS day, COUNT(*) AS shifts FROM work_log GROUP BY 1),
d AS (SELECT day FROM v UNION SELECT day FROM r UNION SELECT day FROM m UNION SELECT day FROM s)
SELECT d.day, CAST(COALESCE(v.visits, 0) AS BIGINT) AS visits, CAST(COALESCE(v.completed, 0) AS BIGINT) AS completed,
       CAST(COALESCE(r.readings, 0) AS BIGINT) AS readings, CAST(COALESCE(m.montage, 0) AS BIGINT) AS montage,
       CAST(COALESCE(s.shifts, 0) AS BIGINT) AS shifts
FROM d LEFT JOIN v USING (day) LEFT JOIN r USING (day) LEFT JOIN m USING (day) LEFT JOIN s USING (day)
