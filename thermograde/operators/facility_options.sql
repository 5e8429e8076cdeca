-- Live facilities of live plants with the chosen name, plus the ALL choice.
SELECT f.name FROM facility f JOIN plant p ON p.id = f.plant_id
WHERE f.is_deleted = false AND p.is_deleted = false AND p.name = '{plant_name}'
UNION ALL SELECT '-= ВСЕ =-'
ORDER BY 1
