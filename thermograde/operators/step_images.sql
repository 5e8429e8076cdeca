-- Sorted image keys per reading and image type, without deleted, unnamed or CCD-named files.
SELECT inspection_step_id, image_type, list_sort(list(CAST(id AS VARCHAR) || '.jpg')) AS image_ids
FROM image
WHERE is_deleted = false AND original_file_name IS NOT NULL AND original_file_name NOT LIKE '%CCD%'
GROUP BY inspection_step_id, image_type
