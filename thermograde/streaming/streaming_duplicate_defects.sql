-- Final duplicate groups: as the batch duplicate defects.
-- requires: duplicate_defects
SELECT * FROM duplicate_defects
