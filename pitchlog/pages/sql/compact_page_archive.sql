SELECT sha256(content) AS content_sha256, octet_length(content) AS size_bytes, count(*) AS copies,
       min(file_path) AS first_path, min(modified_at) AS first_modified
FROM match_files
GROUP BY content
