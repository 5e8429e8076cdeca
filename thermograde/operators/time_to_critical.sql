-- Kaplan-Meier estimate over spells between critical visits, per equipment class.
-- requires: reading_grades
WITH v AS (
  SELECT i.id, i.equipment_id, i.started_at, bool_or(g.criticality = 'CRITICAL') AS critical
  FROM inspection i JOIN reading_grades g ON g.inspection_id = i.id
  WHERE i.status = 'COMPLETED' AND i.is_deleted = false AND i.equipment_id IN (SELECT id FROM equipment)
  GROUP BY ALL
),
o AS (
  SELECT *, lag(critical) OVER w AS was_critical, lead(id) OVER w AS next_id, last_value(started_at) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_at,
         min(CASE WHEN critical THEN started_at END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS turned_at
  FROM v WINDOW w AS (PARTITION BY equipment_id ORDER BY started_at, id)
),
s AS (
  SELECT CASE WHEN contains(e.equipment_type_name, 'двигатель') THEN 'MOTOR' ELSE 'PANEL' END AS is_panel, turned_at IS NOT NULL AS turned,
         CAST(floor((epoch_us(coalesce(turned_at, last_at)) - epoch_us(started_at)) / 8.64e10) AS INT) AS days
  FROM o JOIN equipment e ON e.id = o.equipment_id
  WHERE NOT critical AND next_id IS NOT NULL AND coalesce(was_critical, true)
),
d AS (SELECT is_panel, days, count(*) AS spells, count(*) FILTER (WHERE turned) AS turned FROM s GROUP BY ALL),
r AS (SELECT *, sum(spells) OVER (PARTITION BY is_panel ORDER BY days DESC) AS at_risk FROM d)
SELECT is_panel, days, CAST(at_risk AS BIGINT) AS at_risk, turned,
       product(1 - turned / at_risk) OVER (PARTITION BY is_panel ORDER BY days) AS free_share
FROM r WHERE turned > 0
