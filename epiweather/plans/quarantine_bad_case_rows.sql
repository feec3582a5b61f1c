-- Case rows that cannot enter the panel, with the reason.
WITH tagged AS (
  SELECT c.report_id, c.source_file, c.week_start, p.state,
         CASE WHEN regexp_full_match(trim(c.week_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(c.week_start), '%Y-%m-%d') AS DATE) END AS week_date
  FROM case_reports c
  LEFT JOIN places p
    ON p.city = regexp_replace(regexp_extract(c.source_file, '[^/]*$'), '_dengue\.csv$', '')
)
SELECT report_id, source_file, week_start,
       CASE WHEN state IS NULL THEN 'unknown_city' ELSE 'bad_week_start' END AS reason
FROM tagged
WHERE state IS NULL OR week_date IS NULL
