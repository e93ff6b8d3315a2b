-- Folder entries whose bytes equal another entry's, with the SHA-256 digest and group size.
WITH hashed AS (
  SELECT regexp_extract(path, '[^/]*$') AS image_id, sha256(content) AS digest, length
  FROM image_files)
SELECT image_id, digest, length, CAST(count(*) OVER (PARTITION BY digest) AS BIGINT) AS copies
FROM hashed
QUALIFY count(*) OVER (PARTITION BY digest) >= 2
