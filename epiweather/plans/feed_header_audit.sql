-- Files whose cleaned header differs from their feed's most frequent layout.
WITH files AS (
  SELECT file_name, feed,
         list_transform(string_split(header, CASE WHEN feed = 'climate' THEN ';' ELSE ',' END),
                        lambda x: lower(replace(regexp_replace(x, '[#,@&]', '', 'g'), ' ', '_'))) AS names
  FROM feed_files
), layouts AS (
  SELECT feed, names, array_to_string(names, '|') AS joined, count(*) AS files FROM files GROUP BY ALL
), usual AS (
  SELECT feed, names AS usual_names FROM layouts
  QUALIFY row_number() OVER (PARTITION BY feed ORDER BY files DESC, joined ASC) = 1
)
SELECT f.file_name, f.feed, CAST(len(f.names) AS INTEGER) AS fields,
       list_sort(list_distinct(list_filter(f.names, lambda x: x <> '')))
         = list_sort(list_distinct(list_filter(u.usual_names, lambda x: x <> ''))) AS same_names,
       f.names = u.usual_names AS same_order
FROM files f LEFT JOIN usual u ON u.feed = f.feed
