-- Live containers at depth 1 or 2 of the chosen plant and facility, plus the ALL choice.
-- requires: equipment_view
SELECT equipment_path AS name FROM equipment_view
WHERE is_container = true AND equipment_depth <= 2 AND is_deleted = false
  AND plant_name = '{plant_name}' AND facility_name = '{facility_name}' AND '{facility_name}' <> '-= ВСЕ =-'
UNION ALL SELECT '-= ВСЕ =-'
ORDER BY 1
