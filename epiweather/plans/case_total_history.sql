-- Monthly totals computed anew for each day with reports, keeping the days on which they change.
WITH usable AS (
  SELECT regexp_replace(regexp_extract(r.source_file, '[^/]*$'), '_dengue\.csv$', '') AS city,
         CAST(try_strptime(trim(r.week_start), '%Y-%m-%d') AS DATE) AS week_start,
         CAST(try_strptime(r.model_version, '%Y-%m-%d') AS DATE) AS model_version,
         r.locality_id, r.cases, r.fetched_at, r.report_id,
         DATE '1970-01-01' + CAST(epoch_us(r.fetched_at) // 86400000000 AS INTEGER) AS day
  FROM case_reports r
  WHERE regexp_full_match(trim(r.week_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), placed AS (
  SELECT u.*, p.state, CAST(date_trunc('month', u.week_start) AS DATE) AS month_start
  FROM usable u JOIN places p ON p.city = u.city WHERE u.week_start IS NOT NULL
), days AS (
  SELECT DISTINCT city, state, month_start, day FROM placed
), as_known AS (
  SELECT d.city, d.state, d.month_start, d.day, p.cases
  FROM days d JOIN placed p ON p.city = d.city AND p.month_start = d.month_start AND p.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.city, d.month_start, d.day, p.locality_id, p.week_start
                             ORDER BY p.model_version DESC NULLS LAST, p.fetched_at DESC, p.report_id DESC) = 1
), totals AS (
  SELECT city, state, month_start, day, CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases FROM as_known GROUP BY ALL
), changes AS (
  SELECT * FROM totals
  QUALIFY cases IS DISTINCT FROM lag(cases) OVER (PARTITION BY city, month_start ORDER BY day)
), history AS (
  SELECT city, state, month_start, day AS known_from,
         lead(day) OVER (PARTITION BY city, month_start ORDER BY day) - 1 AS known_to, cases
  FROM changes
)
SELECT * FROM history
