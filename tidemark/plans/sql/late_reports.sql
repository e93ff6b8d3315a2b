-- Valid reports whose UTC day is earlier than the day in their export's file name.
WITH valid AS (
  SELECT mmsi, source_file,
         CAST(epoch(try_strptime(report_time, '%d/%m/%Y %H:%M:%S')) AS BIGINT) AS ts
  FROM ais_reports
  WHERE regexp_full_match(report_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)),
dated AS (
  SELECT mmsi, ts, source_file,
         CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS report_day,
         CAST(strptime(regexp_extract(source_file, 'ais_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS file_day
  FROM valid WHERE ts IS NOT NULL)
SELECT mmsi, ts, source_file, report_day, file_day,
       CAST(date_diff('day', report_day, file_day) AS INTEGER) AS days_late
FROM dated WHERE report_day < file_day
