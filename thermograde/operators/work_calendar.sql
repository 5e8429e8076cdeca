-- Fleet-wide workload of every day of the period, idle days included.
-- requires: fleet_daily_totals
SELECT CAST(g.day AS DATE) AS day, COALESCE(visits, 0) AS visits, COALESCE(completed, 0) AS completed,
       COALESCE(readings, 0) AS readings, COALESCE(montage, 0) AS montage, COALESCE(shifts, 0) AS shifts
FROM generate_series(DATE '{period_start}', DATE '{period_end}', INTERVAL 1 DAY) AS g(day)
LEFT JOIN fleet_daily_totals f ON f.day = CAST(g.day AS DATE)
