-- The curated installation table: one row per installation id, as stored.
SELECT DISTINCT * FROM sticker_installation
