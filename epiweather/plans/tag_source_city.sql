-- Every source file of both feeds with its city, state from the manifest, and row count.
WITH files AS (
  SELECT source_file, 'cases' AS feed,
         regexp_replace(regexp_extract(source_file, '[^/]*$'), '_dengue\.csv$', '') AS city, count(*) AS rows
  FROM case_reports GROUP BY source_file
  UNION ALL
  SELECT source_file, 'climate',
         regexp_replace(regexp_extract(source_file, '[^/]*$'), '_clima\.csv$', ''), count(*)
  FROM climate_readings GROUP BY source_file
)
SELECT f.source_file, f.feed, f.city, p.state, f.rows FROM files f LEFT JOIN places p ON p.city = f.city
