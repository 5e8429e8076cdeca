-- Live inspectors with their positions.
SELECT id, full_name, position FROM inspector WHERE is_deleted = false ORDER BY full_name, id
