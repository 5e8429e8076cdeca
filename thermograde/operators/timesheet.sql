-- Hours per person and day: the union of their shift parts, found from the breaks between these.
WITH m AS (
  SELECT DISTINCT id, started_at AS b, completed_at AS e, unnest(list_concat([inspector_id], coalesce(crew_ids, []))) AS member FROM work_log
),
p AS (
  SELECT member, CAST(d AS DATE) AS day, greatest(b, d) AS b, least(e, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d FROM m WHERE e > b AND member IS NOT NULL)
),
o AS (SELECT *, max(e) OVER (PARTITION BY member, day ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p),
i AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR before < b) OVER (PARTITION BY member, day ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS island FROM o),
u AS (SELECT member, day, epoch_us(max(e)) - epoch_us(min(b)) AS us FROM i GROUP BY member, day, island),
h AS (SELECT member, day, sum(us) / 3.6e9 AS hours FROM u GROUP BY ALL),
s AS (SELECT member, day, sum(epoch_us(e) - epoch_us(b)) / 3.6e9 AS shift_hours FROM p GROUP BY ALL),
w AS (SELECT member, CAST(b AS DATE) AS day, count(*) AS open_shifts FROM m WHERE e IS NULL AND member IS NOT NULL GROUP BY ALL)
SELECT member AS inspector_id, day, full_name, coalesce(hours, 0) AS hours, coalesce(shift_hours, 0) AS shift_hours,
       coalesce(open_shifts, 0) AS open_shifts
FROM h JOIN s USING (member, day) FULL JOIN w USING (member, day) LEFT JOIN inspector ON inspector.id = member
