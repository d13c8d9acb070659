"""DuckDB SQL for the expected output of the upload-matching stream after all input has been processed."""

UPLOAD_STATUS = """
SELECT coalesce(r.request_id, f.request_id) AS request_id,
    CASE WHEN count(r.request_id) = 0 THEN 'no_request' WHEN count(file_path) = 0 THEN 'no_files' ELSE 'matched' END
        AS status,
    count(file_path) AS files, coalesce(sum(octet_length(file_bytes)), 0)::BIGINT AS size_bytes,
    count(*) FILTER (modified_at > requested_at) AS late_files
FROM (SELECT DISTINCT request_id, requested_at FROM intake_requests) r
FULL JOIN (FROM inbox_files WHERE file_kind IN ('scan', 'manifest') AND request_id IS NOT NULL) f
    ON f.request_id = r.request_id
GROUP BY 1"""
