-- Per shift: visits it contains and visits per hour.
WITH v AS (
  SELECT w.id AS shift_id, COUNT(i.id) AS visits
  FROM work_log w LEFT JOIN inspection i ON i.is_deleted = false AND w.inspector_id = i.inspector_id
       AND w.started_at <= i.started_at AND i.started_at < w.completed_at
  GROUP BY w.id
)
SELECT w.id AS shift_id, w.inspector_id, CAST(v.visits AS BIGINT) AS visits,
       (epoch_us(w.completed_at) - epoch_us(w.started_at)) / 3.6e9 AS hours,
       CASE WHEN (epoch_us(w.completed_at) - epoch_us(w.started_at)) <> 0
            THEN v.visits / ((epoch_us(w.completed_at) - epoch_us(w.started_at)) / 3.6e9) END AS visits_per_hour
FROM work_log w JOIN v ON v.shift_id = w.id
