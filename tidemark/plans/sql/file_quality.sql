-- Per daily export: all rows, malformed times, bad positions, late rows and repeats.
WITH checked AS (
  SELECT source_file,
         CASE WHEN regexp_full_match(report_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(epoch(try_strptime(report_time, '%d/%m/%Y %H:%M:%S')) AS BIGINT) END AS ts,
         coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                  AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS good_position
  FROM ais_reports),
per_file AS (
  SELECT source_file, count(*) AS n_rows,
         count(*) FILTER (WHERE ts IS NULL) AS n_bad_time,
         count(*) FILTER (WHERE NOT good_position) AS n_bad_position,
         count(*) FILTER (WHERE ts IS NOT NULL AND CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE)
               < CAST(try_strptime(regexp_extract(source_file, 'ais_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE)) AS n_late
  FROM checked GROUP BY source_file),
groups AS (
  SELECT source_file, count(*) AS copies FROM ais_reports
  GROUP BY report_time, mobile_type, mmsi, latitude, longitude, nav_status, sog, cog, heading,
           ship_name, ship_type, destination, source_file),
repeats AS (
  SELECT source_file, sum(copies - 1) AS n_repeats FROM groups GROUP BY source_file)
SELECT p.source_file, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_bad_time AS BIGINT) AS n_bad_time,
       CAST(n_bad_position AS BIGINT) AS n_bad_position, CAST(n_late AS BIGINT) AS n_late,
       CAST(coalesce(r.n_repeats, 0) AS BIGINT) AS n_repeats
FROM per_file p LEFT JOIN repeats r ON p.source_file IS NOT DISTINCT FROM r.source_file
