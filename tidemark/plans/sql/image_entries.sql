-- One row per folder entry keyed by the text after the last '/'.
SELECT regexp_extract(path, '[^/]*$') AS image_id, length, modification_time
FROM image_files
