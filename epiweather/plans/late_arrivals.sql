-- Rows per feed and period month, and how many arrived more than 60 days after their period ended.
WITH periods AS (
  SELECT 'cases' AS feed, fetched_at,
         CASE WHEN regexp_full_match(trim(week_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(week_start), '%Y-%m-%d') AS DATE) END AS start_day,
         7 AS length_days
  FROM case_reports
  UNION ALL
  SELECT 'climate', fetched_at, CAST(try_strptime(measured_on, '%Y-%m-%d') AS DATE), 1
  FROM climate_readings
)
SELECT feed, CAST(date_trunc('month', start_day) AS DATE) AS month_start, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(fetched_at) >
         (date_diff('day', DATE '1970-01-01', start_day) + length_days + 60) * CAST(86400000000 AS BIGINT)) AS late_rows
FROM periods WHERE start_day IS NOT NULL
GROUP BY ALL
