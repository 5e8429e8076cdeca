-- Live plants each inspector holds a grant on, one row per plant.
SELECT i.id AS inspector_id, p.id AS plant_id, p.name AS plant_name
FROM inspector i JOIN plant p ON p.is_deleted = false AND list_contains(i.plant_ids, p.id)
ORDER BY i.id, p.name, p.id
