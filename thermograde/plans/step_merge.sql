-- The curated step table: one row per step id, as stored.
SELECT DISTINCT * FROM inspection_step
