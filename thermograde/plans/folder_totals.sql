-- Fleet inventory per plant, facility and folder over non-container equipment.
-- requires: equipment_view
SELECT plant_id, facility_name, replace(replace(equipment_path, ' > ' || name, ''), ' >', ' -') AS full_folder_name,
       COUNT(*) AS leaf_count, CAST(SUM(total_point_count) AS BIGINT) AS total_point_count,
       CAST(SUM(total_sticker_count) AS BIGINT) AS total_sticker_count
FROM equipment_view WHERE is_container = false GROUP BY 1, 2, 3
