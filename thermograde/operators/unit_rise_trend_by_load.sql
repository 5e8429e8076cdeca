-- Per equipment unit, the development of its rise over ambient at full load.
WITH r AS (
  SELECT DISTINCT i.equipment_id, lower(s.unit_name) AS unit_name, s.id, s.started_at,
         CASE WHEN s.nominal_current <> 0 AND s.measured_current <> 0
                   AND s.measured_current * sign(s.nominal_current) >= 0.3 * abs(s.nominal_current)
              THEN CAST(s.t_observed - s.t_environment AS DOUBLE)
                   / pow(CAST(s.measured_current AS DOUBLE) / CAST(s.nominal_current AS DOUBLE), 2) END AS rise
  FROM inspection_step s JOIN inspection i ON i.id = s.inspection_id
  WHERE s.is_deleted = false AND i.is_deleted = false AND s.unit_name IS NOT NULL
), u AS (
  SELECT *, MIN(CASE WHEN rise IS NOT NULL THEN started_at END) OVER (PARTITION BY equipment_id, unit_name) AS origin FROM r
)
SELECT equipment_id, unit_name, COUNT(*) AS readings, COUNT(rise) AS usable,
       MIN(started_at) FILTER (rise IS NOT NULL) AS first_at,
       FIRST(rise ORDER BY started_at, id) FILTER (rise IS NOT NULL) AS first_rise,
       MAX(started_at) FILTER (rise IS NOT NULL) AS last_at,
       FIRST(rise ORDER BY started_at DESC, id DESC) FILTER (rise IS NOT NULL) AS last_rise,
       CASE WHEN COUNT(DISTINCT started_at) FILTER (rise IS NOT NULL) > 1
            THEN regr_slope(rise, date_diff('microsecond', origin, started_at) / 8.64e10) END AS rise_per_day
FROM u GROUP BY 1, 2
