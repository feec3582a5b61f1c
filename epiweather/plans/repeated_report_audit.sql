-- Per case file: rows, distinct reports, re-delivered rows and weeks published more than once.
WITH weeks AS (
  SELECT source_file, locality_id, trim(week_start) AS week_text, count(DISTINCT report_id) AS reports
  FROM case_reports GROUP BY ALL
)
SELECT f.source_file, f.rows, f.distinct_reports, f.rows - f.distinct_reports AS repeated_rows,
       coalesce(w.revised_weeks, 0) AS revised_weeks
FROM (SELECT source_file, count(*) AS rows, count(DISTINCT report_id) AS distinct_reports
      FROM case_reports GROUP BY source_file) f
LEFT JOIN (SELECT source_file, count(*) AS revised_weeks FROM weeks WHERE reports > 1 GROUP BY source_file) w
  USING (source_file)
