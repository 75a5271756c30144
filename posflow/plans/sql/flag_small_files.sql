-- Uploads of at most 100 stored bytes.
SELECT upload_id, path, length FROM feed_files WHERE length <= 100
