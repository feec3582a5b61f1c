-- Per city with at least 3 panel months: correlation of cases with rainfall and with mean temperature.
WITH cases_tagged AS (
  SELECT report_id, locality_id, cases, population, fetched_at,
         CAST(try_strptime(model_version, '%Y-%m-%d') AS DATE) AS model_version,
         regexp_replace(regexp_extract(source_file, '[^/]*$'), '_dengue\.csv$', '') AS city,
         CASE WHEN regexp_full_match(trim(week_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(week_start), '%Y-%m-%d') AS DATE) END AS week_start
  FROM case_reports
), cases_current AS (
  SELECT t.*, p.state FROM cases_tagged t JOIN places p ON p.city = t.city
  WHERE t.week_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.city, t.locality_id, t.week_start
                             ORDER BY t.model_version DESC NULLS LAST, t.fetched_at DESC, t.report_id DESC) = 1
), monthly_cases AS (
  SELECT city, state, CAST(date_trunc('month', week_start) AS DATE) AS month_start,
         CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases, min(population) AS population
  FROM cases_current GROUP BY ALL
),
climate_parsed AS (
  SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '_clima\.csv$', '') AS city,
         CAST(date_trunc('month', CAST(try_strptime(measured_on, '%Y-%m-%d') AS DATE)) AS DATE) AS month_start,
         CASE WHEN lower(trim(precip_mm)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(precip_mm), ',', '.') AS DOUBLE) END AS precip_mm,
         CASE WHEN lower(trim(temp_max_c)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(temp_max_c), ',', '.') AS DOUBLE) END AS temp_max_c,
         CASE WHEN lower(trim(temp_mean_c)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(temp_mean_c), ',', '.') AS DOUBLE) END AS temp_mean_c,
         CASE WHEN lower(trim(temp_min_c)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(temp_min_c), ',', '.') AS DOUBLE) END AS temp_min_c,
         CASE WHEN lower(trim(humidity_pct)) IN ('null', '') THEN NULL ELSE TRY_CAST(replace(trim(humidity_pct), ',', '.') AS DOUBLE) END AS humidity_pct
  FROM climate_readings
), complete_climate AS (
  SELECT c.city, p.state, c.month_start, c.precip_mm, c.temp_max_c, c.temp_mean_c, c.temp_min_c, c.humidity_pct
  FROM climate_parsed c JOIN places p ON p.city = c.city
  WHERE c.month_start IS NOT NULL AND c.precip_mm IS NOT NULL AND c.temp_max_c IS NOT NULL
    AND c.temp_mean_c IS NOT NULL AND c.temp_min_c IS NOT NULL AND c.humidity_pct IS NOT NULL
),
panel AS (
  SELECT w.month_start, w.precip_mm, w.temp_max_c, w.temp_mean_c, w.temp_min_c, w.humidity_pct,
         w.city, w.state, c.cases, c.population,
         CAST(year(w.month_start) AS INTEGER) AS year, CAST(month(w.month_start) AS INTEGER) AS month
  FROM complete_climate w JOIN monthly_cases c ON c.city = w.city AND c.month_start = w.month_start
)
SELECT city, count(*) AS months,
       CASE WHEN var_pop(cases) = 0 OR var_pop(precip_mm) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(CAST(cases AS DOUBLE), precip_mm))) END AS corr_precip,
       CASE WHEN var_pop(cases) = 0 OR var_pop(temp_mean_c) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(CAST(cases AS DOUBLE), temp_mean_c))) END AS corr_temp
FROM panel GROUP BY city HAVING count(*) >= 3
