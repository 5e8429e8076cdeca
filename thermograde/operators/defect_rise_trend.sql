-- Per defect: first and last rise over ambient.
WITH s AS (
  SELECT DISTINCT st.id, st.defect_id, st.started_at, st.t_observed - st.t_environment AS rise
  FROM inspection_step st JOIN inspection i ON i.id = st.inspection_id AND i.is_deleted = false
  WHERE st.is_deleted = false AND st.defect_id IS NOT NULL AND st.t_observed IS NOT NULL AND st.t_environment IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (PARTITION BY defect_id ORDER BY started_at, id) AS a,
            row_number() OVER (PARTITION BY defect_id ORDER BY started_at DESC, id DESC) AS z,
            COUNT(*) OVER (PARTITION BY defect_id) AS n
  FROM s
)
SELECT f.defect_id, f.n AS readings, f.started_at AS first_at, l.started_at AS last_at, f.rise AS first_rise,
       l.rise AS last_rise, CAST(l.rise - f.rise AS DECIMAL(10,2)) AS change
FROM o f JOIN o l ON l.defect_id = f.defect_id AND l.z = 1
WHERE f.a = 1 AND f.n >= 2
