-- The panel with missing measures estimated, one measure per row until the last step.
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
), measured AS (
  SELECT c.city, p.state, c.month_start, u.measure, u.value
  FROM climate_parsed c JOIN places p ON p.city = c.city,
       LATERAL (SELECT unnest(['precip_mm', 'temp_max_c', 'temp_mean_c', 'temp_min_c', 'humidity_pct']) AS measure,
                       unnest([c.precip_mm, c.temp_max_c, c.temp_mean_c, c.temp_min_c, c.humidity_pct]) AS value) u
  WHERE c.month_start IS NOT NULL AND u.value IS NOT NULL
), normals AS (
  SELECT city, month(month_start) AS month, measure, avg(value) AS normal FROM measured GROUP BY ALL
), deviations AS (
  SELECT m.state, m.month_start, m.measure, avg(m.value - n.normal) AS deviation
  FROM measured m JOIN normals n ON n.city = m.city AND n.month = month(m.month_start) AND n.measure = m.measure
  GROUP BY ALL
), filled AS (
  SELECT c.city, c.month_start, n.measure, v.value IS NULL AS is_estimate,
         coalesce(v.value, CASE n.measure WHEN 'precip_mm' THEN greatest(0, n.normal + coalesce(d.deviation, 0))
                                          WHEN 'humidity_pct' THEN least(100, n.normal + coalesce(d.deviation, 0))
                                          ELSE n.normal + coalesce(d.deviation, 0) END) AS value
  FROM monthly_cases c
  JOIN normals n ON n.city = c.city AND n.month = month(c.month_start)
  LEFT JOIN measured v ON v.city = c.city AND v.month_start = c.month_start AND v.measure = n.measure
  LEFT JOIN deviations d ON d.state = c.state AND d.month_start = c.month_start AND d.measure = n.measure
), weather AS (
  SELECT city, month_start, max(value) FILTER (measure = 'precip_mm') AS precip_mm,
         max(value) FILTER (measure = 'temp_max_c') AS temp_max_c,
         max(value) FILTER (measure = 'temp_mean_c') AS temp_mean_c,
         max(value) FILTER (measure = 'temp_min_c') AS temp_min_c,
         max(value) FILTER (measure = 'humidity_pct') AS humidity_pct,
         CAST(count(*) FILTER (is_estimate) AS INTEGER) AS estimated
  FROM filled GROUP BY ALL HAVING count(*) = 5
)
SELECT w.month_start, w.precip_mm, w.temp_max_c, w.temp_mean_c, w.temp_min_c, w.humidity_pct, c.city, c.state, c.cases, c.population,
       CAST(year(w.month_start) AS INTEGER) AS year, CAST(month(w.month_start) AS INTEGER) AS month, w.estimated
FROM weather w JOIN monthly_cases c ON c.city = w.city AND c.month_start = w.month_start
