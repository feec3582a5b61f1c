-- Usable case rows: known city (file name without _dengue.csv) and a strict yyyy-MM-dd week.
WITH tagged AS (
  SELECT report_id, source_file, week_start AS raw_week, locality_id, epi_week, cases, population,
         model_version, fetched_at,
         regexp_replace(regexp_extract(source_file, '[^/]*$'), '_dengue\.csv$', '') AS city,
         CASE WHEN regexp_full_match(trim(week_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(week_start), '%Y-%m-%d') AS DATE) END AS week_start
  FROM case_reports
)
SELECT t.report_id, t.city, p.state, t.locality_id, t.week_start, t.epi_week, t.cases, t.population,
       CAST(try_strptime(t.model_version, '%Y-%m-%d') AS DATE) AS model_version, t.fetched_at
FROM tagged t JOIN places p ON p.city = t.city
WHERE t.week_start IS NOT NULL
