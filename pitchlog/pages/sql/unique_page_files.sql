SELECT string_split(file_path, '/')[-1] AS file_name, min(file_path) AS file_path, count(*) AS copies
FROM match_files
WHERE ends_with(file_path, '.html') AND NOT regexp_matches(file_path, '(^|/)\.')
GROUP BY file_name
