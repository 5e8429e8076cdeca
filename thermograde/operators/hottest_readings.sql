-- Top ten graded readings per plant by overall excess.
-- requires: equipment_view, reading_grades, defect_readings, graded_readings
SELECT * FROM (
  SELECT plant_id, CAST(row_number() OVER (PARTITION BY plant_id ORDER BY t_over_max_excess DESC, step_id) AS INTEGER) AS rank,
         step_id, equipment_id, t_over_max_excess, criticality
  FROM graded_readings
) WHERE rank <= {top}
