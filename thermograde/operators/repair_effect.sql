-- Per resolved defect, the unit's rise at full load before and after the repair.
WITH r AS (
  SELECT DISTINCT i.equipment_id, lower(s.unit_name) AS unit_name, s.id, s.started_at,
         CAST(s.t_observed - s.t_environment AS DOUBLE)
         / pow(CAST(s.measured_current AS DOUBLE) / CAST(s.nominal_current AS DOUBLE), 2) AS rise
  FROM inspection_step s JOIN inspection i ON i.id = s.inspection_id
  WHERE s.is_deleted = false AND i.is_deleted = false AND s.t_observed IS NOT NULL AND s.t_environment IS NOT NULL
    AND s.nominal_current <> 0 AND s.measured_current <> 0
    AND s.measured_current * sign(s.nominal_current) >= 0.3 * abs(s.nominal_current)
), d AS (
  SELECT d.id, d.equipment_id,
         arg_max(r.id, (r.started_at, r.id)) FILTER (r.started_at < d.resolved_at) AS b,
         arg_min(r.id, (r.started_at, r.id)) FILTER (r.started_at >= d.resolved_at) AS a
  FROM equipment_defect d
  LEFT JOIN r ON r.equipment_id = d.equipment_id AND r.unit_name = lower(d.unit_name)
  WHERE d.is_deleted = false AND d.status = 'RESOLVED' AND d.resolved_at IS NOT NULL AND d.unit_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT d.id AS defect_id, d.equipment_id, d.b AS before_step_id, rb.rise AS before_rise,
       d.a AS after_step_id, ra.rise AS after_rise, rb.rise - ra.rise AS cooled_by
FROM d LEFT JOIN r rb ON rb.id = d.b LEFT JOIN r ra ON ra.id = d.a
