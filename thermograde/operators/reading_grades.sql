-- Every live reading of a live inspection with a known defect type, graded.
WITH s AS (
  SELECT DISTINCT * FROM inspection_step WHERE is_deleted = false
),
b AS (
  SELECT s.id AS step_id, s.inspection_id, s.defect_id, s.defect_type_id, s.is_sticker_present,
         s.t_sticker, s.t_observed AS tob, s.t_environment AS ten, s.t_similar_unit AS tsim,
         s.measured_current AS mc, s.nominal_current AS nc, d.t_max, d.t_excess AS te,
         CASE WHEN s.nominal_current > 0 THEN s.measured_current ELSE -s.measured_current END AS smc
  FROM s JOIN defect_type d ON d.id = s.defect_type_id
  WHERE s.inspection_id IN (SELECT id FROM inspection WHERE is_deleted = false)
),
c AS (
  SELECT *,
    CASE WHEN mc <> 0 AND nc <> 0 THEN CAST(mc AS DOUBLE) / CAST(nc AS DOUBLE) END AS lf,
    tob - ten AS dt,
    tob - tsim AS dsim,
    TRY_CAST(NULLIF(regexp_extract(t_sticker, '[0-9]+'), '') AS BIGINT) AS tmin,
    CASE WHEN mc IS NULL OR nc IS NULL OR mc = 0 OR nc = 0 THEN 'OVERLOAD'
         WHEN smc > abs(nc) THEN 'OVERLOAD'
         WHEN smc < 0.3 * abs(nc) THEN 'LOW'
         WHEN smc < 0.6 * abs(nc) THEN 'MEDIUM'
         ELSE 'HIGH' END AS band
  FROM b
),
g AS (
  SELECT *,
    CASE
      WHEN band = 'LOW' AND dt > 10 THEN 1
      WHEN band = 'MEDIUM' AND tsim IS NOT NULL AND dsim * nc * nc >= 120 * mc * mc THEN 2
      WHEN band = 'MEDIUM' AND tsim IS NULL AND dt > 0.36 * te THEN 1
      WHEN band = 'HIGH' AND dt * nc * nc > (te + 30) * mc * mc THEN 1
      WHEN band = 'HIGH' AND dt * nc * nc >= te * mc * mc THEN 2
      WHEN band = 'OVERLOAD' AND dt - te > 30 THEN 1
      WHEN band = 'OVERLOAD' AND dt - te >= 0 THEN 2
      ELSE 3 END AS gload,
    CASE
      WHEN band = 'LOW' AND dt > 10 THEN CAST(dt - 10 AS DOUBLE)
      WHEN band = 'MEDIUM' AND tsim IS NOT NULL AND dsim * nc * nc > 120 * mc * mc
        THEN CAST(dsim AS DOUBLE) / (lf * lf) / 4 - 30
      WHEN band = 'MEDIUM' AND tsim IS NULL AND dt > 0.36 * te
        THEN CAST(dt AS DOUBLE) / 0.36 - CAST(te AS DOUBLE)
      WHEN band = 'HIGH' AND dt * nc * nc > te * mc * mc
        THEN CAST(dt AS DOUBLE) / (lf * lf) - CAST(te AS DOUBLE)
      WHEN band = 'OVERLOAD' AND dt - te > 0 THEN CAST(dt - te AS DOUBLE)
      ELSE 0.0 END AS eload,
    CASE WHEN tmin >= t_max THEN 2 ELSE 3 END AS gst,
    CAST(CASE WHEN tmin - t_max >= 0 THEN tmin - t_max ELSE 0 END AS DECIMAL(21,2)) AS est
  FROM c
)
SELECT step_id, inspection_id, defect_id, lf AS load_factor, band AS load_factor_range,
       CAST(dt AS DECIMAL(9,2)) AS t_observed_excess, tmin AS t_sticker_min,
       gst AS criticality_sticker_numeric, gload AS criticality_load_numeric,
       est AS t_sticker_excess, eload AS t_thermal_excess,
       greatest(CAST(est AS DOUBLE), eload, 0.0) AS t_over_max_excess,
       least(gst, gload) AS criticality_numeric,
       CASE least(gst, gload) WHEN 1 THEN 'CRITICAL' WHEN 2 THEN 'EMERGENCY' ELSE 'DEVELOPING' END AS criticality
FROM g
