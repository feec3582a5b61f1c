-- Per measure: values present, missing, unparsable and zero over all climate lines.
WITH v AS (
  SELECT 'precip_mm' AS measure, precip_mm AS raw FROM climate_readings
  UNION ALL SELECT 'temp_max_c', temp_max_c FROM climate_readings
  UNION ALL SELECT 'temp_mean_c', temp_mean_c FROM climate_readings
  UNION ALL SELECT 'temp_min_c', temp_min_c FROM climate_readings
  UNION ALL SELECT 'humidity_pct', humidity_pct FROM climate_readings
), p AS (
  SELECT measure,
         (raw IS NULL OR lower(trim(raw)) IN ('null', '')) AS missing,
         CASE WHEN raw IS NULL OR lower(trim(raw)) IN ('null', '') THEN NULL
              ELSE TRY_CAST(replace(trim(raw), ',', '.') AS DOUBLE) END AS value
  FROM v
)
SELECT measure, count(*) AS lines,
       count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE NOT missing AND value IS NULL) AS unparsable,
       count(*) FILTER (WHERE value IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE value = 0) AS zeros
FROM p GROUP BY measure
