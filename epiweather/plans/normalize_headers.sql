-- Every delivered file's header fields with their cleaned column names.
WITH fields AS (
  SELECT file_name,
         string_split(header, CASE WHEN feed = 'climate' THEN ';' ELSE ',' END) AS parts
  FROM feed_files
)
SELECT file_name, CAST(i AS INTEGER) AS position, parts[i] AS raw_name,
       lower(replace(regexp_replace(parts[i], '[#,@&]', '', 'g'), ' ', '_')) AS clean_name
FROM fields, range(1, len(parts) + 1) AS r(i)
