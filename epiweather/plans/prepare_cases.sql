-- Monthly case totals per city: current weekly reports rolled up to the month each week starts in.
WITH tagged AS (
  SELECT report_id, locality_id, cases, population, fetched_at,
         CAST(try_strptime(model_version, '%Y-%m-%d') AS DATE) AS model_version,
         regexp_replace(regexp_extract(source_file, '[^/]*$'), '_dengue\.csv$', '') AS city,
         CASE WHEN regexp_full_match(trim(week_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(week_start), '%Y-%m-%d') AS DATE) END AS week_start
  FROM case_reports
), current AS (
  SELECT t.*, p.state FROM tagged t JOIN places p ON p.city = t.city
  WHERE t.week_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.city, t.locality_id, t.week_start
                             ORDER BY t.model_version DESC NULLS LAST, t.fetched_at DESC, t.report_id DESC) = 1
)
SELECT city, state, CAST(date_trunc('month', week_start) AS DATE) AS month_start,
       CAST(sum(coalesce(cases, 0)) AS BIGINT) AS cases, min(population) AS population
FROM current
GROUP BY ALL
