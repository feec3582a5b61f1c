-- Complete monthly weather rows of known cities.
WITH parsed AS (
  SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '_clima\.csv$', '') AS city,
         CAST(date_trunc('month', CAST(try_strptime(measured_on, '%Y-%m-%d') AS DATE)) AS DATE) AS month_start,
         CASE WHEN lower(trim(precip_mm)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(precip_mm), ',', '.') AS DOUBLE) END AS precip_mm,
         CASE WHEN lower(trim(temp_max_c)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(temp_max_c), ',', '.') AS DOUBLE) END AS temp_max_c,
         CASE WHEN lower(trim(temp_mean_c)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(temp_mean_c), ',', '.') AS DOUBLE) END AS temp_mean_c,
         CASE WHEN lower(trim(temp_min_c)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(temp_min_c), ',', '.') AS DOUBLE) END AS temp_min_c,
         CASE WHEN lower(trim(humidity_pct)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(humidity_pct), ',', '.') AS DOUBLE) END AS humidity_pct
  FROM climate_readings
)
SELECT c.city, p.state, c.month_start, c.precip_mm, c.temp_max_c, c.temp_mean_c, c.temp_min_c, c.humidity_pct
FROM parsed c JOIN places p ON p.city = c.city
WHERE c.month_start IS NOT NULL AND c.precip_mm IS NOT NULL AND c.temp_max_c IS NOT NULL
  AND c.temp_mean_c IS NOT NULL AND c.temp_min_c IS NOT NULL AND c.humidity_pct IS NOT NULL
