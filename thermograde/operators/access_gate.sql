-- Plant names an inspector may open: a grant on every plant of that name.
WITH g AS (SELECT DISTINCT id AS inspector_id, unnest(plant_ids) AS plant_id FROM inspector),
names AS (SELECT name, list_sort(list(id)) AS plant_ids, COUNT(*) AS n FROM plant GROUP BY name),
held AS (
  SELECT g.inspector_id, p.name, COUNT(DISTINCT p.id) AS k
  FROM g JOIN plant p ON p.id = g.plant_id GROUP BY 1, 2
)
SELECT h.inspector_id, h.name AS plant_name, n.plant_ids
FROM held h JOIN names n ON n.name = h.name WHERE h.k = n.n
