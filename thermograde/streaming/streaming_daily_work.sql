-- Final daily work: completed live visits and their distinct live readings per day and inspector.
SELECT CAST(i.started_at AS DATE) AS day, i.inspector_id, COUNT(DISTINCT i.id) AS inspections, COUNT(DISTINCT s.id) AS readings
FROM inspection i LEFT JOIN inspection_step s ON s.inspection_id = i.id AND s.is_deleted = false
WHERE i.is_deleted = false AND i.status = 'COMPLETED'
GROUP BY 1, 2
