-- Graded readings of registered live defects: reading grades within defect readings, with step fields.
-- requires: equipment_view, reading_grades, defect_readings
SELECT r.*, g.load_factor, g.load_factor_range, g.t_observed_excess, g.t_sticker_min,
       g.criticality_sticker_numeric, g.criticality_load_numeric, g.t_sticker_excess,
       g.t_thermal_excess, g.t_over_max_excess, g.criticality_numeric, g.criticality,
       s.started_at AS step_started_at, s.is_sticker_present
FROM defect_readings r
JOIN reading_grades g ON g.step_id = r.step_id
JOIN (SELECT DISTINCT id, started_at, is_sticker_present FROM inspection_step) s ON s.id = r.step_id
