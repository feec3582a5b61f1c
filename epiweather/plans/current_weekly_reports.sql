-- One current report per city, sub-area and week: latest model run, then fetch, then report id.
WITH tagged AS (
  SELECT report_id, locality_id, cases, population, fetched_at,
         CAST(try_strptime(model_version, '%Y-%m-%d') AS DATE) AS model_version,
         regexp_replace(regexp_extract(source_file, '[^/]*$'), '_dengue\.csv$', '') AS city,
         CASE WHEN regexp_full_match(trim(week_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(week_start), '%Y-%m-%d') AS DATE) END AS week_start
  FROM case_reports
), scanned AS (
  SELECT t.*, p.state FROM tagged t JOIN places p ON p.city = t.city WHERE t.week_start IS NOT NULL
)
SELECT city, state, locality_id, week_start, report_id, cases, population, model_version
FROM scanned
QUALIFY row_number() OVER (PARTITION BY city, locality_id, week_start
                           ORDER BY model_version DESC NULLS LAST, fetched_at DESC, report_id DESC) = 1
