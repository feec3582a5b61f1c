-- Per city: lines, complete lines, month span and the longest run of consecutive incomplete months.
WITH parsed AS (
  SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '_clima\.csv$', '') AS city,
         CAST(date_trunc('month', CAST(try_strptime(measured_on, '%Y-%m-%d') AS DATE)) AS DATE) AS month_start,
         coalesce(TRY_CAST(replace(trim(precip_mm), ',', '.') AS DOUBLE) IS NOT NULL AND lower(trim(precip_mm)) NOT IN ('null', '')
          AND TRY_CAST(replace(trim(temp_max_c), ',', '.') AS DOUBLE) IS NOT NULL AND lower(trim(temp_max_c)) NOT IN ('null', '')
          AND TRY_CAST(replace(trim(temp_mean_c), ',', '.') AS DOUBLE) IS NOT NULL AND lower(trim(temp_mean_c)) NOT IN ('null', '')
          AND TRY_CAST(replace(trim(temp_min_c), ',', '.') AS DOUBLE) IS NOT NULL AND lower(trim(temp_min_c)) NOT IN ('null', '')
          AND TRY_CAST(replace(trim(humidity_pct), ',', '.') AS DOUBLE) IS NOT NULL AND lower(trim(humidity_pct)) NOT IN ('null', ''), false) AS complete
  FROM climate_readings
), lines AS (
  SELECT l.*, p.state FROM parsed l JOIN places p ON p.city = l.city
), runs AS (
  SELECT city, year(month_start) * 12 + month(month_start)
               - row_number() OVER (PARTITION BY city ORDER BY month_start) AS run
  FROM lines WHERE NOT complete AND month_start IS NOT NULL
), longest AS (
  SELECT city, max(n) AS longest_gap FROM (SELECT city, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY city
)
SELECT l.city, l.state, count(*) AS lines, count(*) FILTER (WHERE l.complete) AS complete_lines,
       min(l.month_start) AS first_month, max(l.month_start) AS last_month,
       CAST(coalesce(max(g.longest_gap), 0) AS INTEGER) AS longest_gap
FROM lines l LEFT JOIN longest g ON g.city = l.city
GROUP BY l.city, l.state
