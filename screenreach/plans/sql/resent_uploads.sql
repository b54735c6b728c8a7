-- The files that repeat the kind and text of an earlier one.
SELECT upload_id, kind, min(upload_id) OVER (PARTITION BY kind, body) AS first_upload_id
FROM uploads
WHERE body <> ''
QUALIFY upload_id > first_upload_id
