-- How often two inspectors share a shift.
WITH m AS (
  SELECT DISTINCT shift_id, member FROM (
    SELECT id AS shift_id, inspector_id AS member FROM work_log
    UNION ALL SELECT id, unnest(crew_ids) FROM work_log
  ) WHERE member IS NOT NULL
)
SELECT a.member AS first_id, b.member AS second_id, COUNT(*) AS shifts
FROM m a JOIN m b ON a.shift_id = b.shift_id AND a.member < b.member
GROUP BY 1, 2
