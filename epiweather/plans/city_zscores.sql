-- One city's z-scores (population deviation over all its months) and incidence.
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
), dim_date AS (
  SELECT row_number() OVER (ORDER BY month_start) AS date_id,
         CAST(month(month_start) AS INTEGER) AS month, CAST(year(month_start) AS INTEGER) AS year
  FROM (SELECT DISTINCT month_start FROM panel)
), dim_city AS (
  SELECT row_number() OVER (ORDER BY first_month, city, state, population ASC NULLS FIRST) AS city_id,
         city, state, population
  FROM (SELECT city, state, population, min(month_start) AS first_month FROM panel GROUP BY ALL)
), city_key AS (
  SELECT city, state, min(city_id) AS city_id FROM dim_city GROUP BY ALL
), keyed AS (
  SELECT p.*, row_number() OVER (ORDER BY p.month_start, p.city, p.state) AS fact_id, d.date_id, k.city_id
  FROM panel p JOIN dim_date d ON d.year = p.year AND d.month = p.month
  JOIN city_key k ON k.city = p.city AND k.state = p.state
), fact_climate AS (
  SELECT fact_id AS climate_id, precip_mm, temp_max_c, temp_mean_c, temp_min_c, humidity_pct, date_id, city_id FROM keyed
), fact_cases AS (
  SELECT fact_id AS case_id, cases, date_id, city_id, fact_id AS climate_id FROM keyed
), star AS (
  SELECT d.month, d.year, c.city, c.population, c.state, f.cases,
         m.temp_max_c, m.temp_mean_c, m.temp_min_c, m.humidity_pct, m.precip_mm
  FROM fact_cases f JOIN fact_climate m ON m.climate_id = f.climate_id
  JOIN dim_date d ON d.date_id = f.date_id JOIN dim_city c ON c.city_id = f.city_id
), star_rows AS (
  SELECT make_date(year, month, 1) AS month_start, * FROM star
),
scored AS (
  SELECT month_start, city, state, cases, temp_mean_c, precip_mm, population,
         CASE WHEN stddev_pop(cases) OVER () = 0 THEN 0.0
              ELSE (cases - avg(cases) OVER ()) / stddev_pop(cases) OVER () END AS cases_z,
         CASE WHEN stddev_pop(temp_mean_c) OVER () = 0 THEN 0.0
              ELSE (temp_mean_c - avg(temp_mean_c) OVER ()) / stddev_pop(temp_mean_c) OVER () END AS temp_mean_z,
         CASE WHEN stddev_pop(precip_mm) OVER () = 0 THEN 0.0
              ELSE (precip_mm - avg(precip_mm) OVER ()) / stddev_pop(precip_mm) OVER () END AS precip_z,
         CASE WHEN population <> 0 THEN cases * 100.0 / population END AS incidence_pct
  FROM star_rows WHERE city = 'sao_tiberinho_da_serra'
)
SELECT * FROM scored
