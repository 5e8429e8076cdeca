-- Earlier readings per defect equipment in [since, before), newest first, as aligned arrays.
WITH s AS (SELECT DISTINCT * FROM inspection_step WHERE is_deleted = false),
h AS (
  SELECT d.equipment_id, s.id, d.unit_name, s.started_at, s.t_sticker, s.t_observed, s.t_environment, dt.t_excess
  FROM s
  JOIN inspection i ON i.id = s.inspection_id AND i.is_deleted = false
  JOIN equipment_defect d ON d.id = s.defect_id AND d.is_deleted = false
  JOIN defect_type dt ON dt.id = s.defect_type_id
  JOIN equipment e ON e.id = d.equipment_id
  JOIN facility f ON f.id = e.facility_id
  JOIN plant p ON p.id = f.plant_id
  WHERE s.started_at >= TIMESTAMP '{since}' AND s.started_at < TIMESTAMP '{before}'
)
SELECT equipment_id,
       list(id ORDER BY started_at DESC, id DESC) AS step_ids,
       list(unit_name ORDER BY started_at DESC, id DESC) AS history_unit_name,
       list(started_at ORDER BY started_at DESC, id DESC) AS history_detected_at,
       list(t_sticker ORDER BY started_at DESC, id DESC) AS history_t_sticker,
       list(t_observed ORDER BY started_at DESC, id DESC) AS history_t_observed,
       list(t_environment ORDER BY started_at DESC, id DESC) AS history_t_environment,
       list(t_excess ORDER BY started_at DESC, id DESC) AS history_t_excess
FROM h GROUP BY equipment_id
