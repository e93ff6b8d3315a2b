-- Distinct transmitters and valid reports per UTC hour.
WITH valid AS (
  SELECT mmsi, CAST(epoch(try_strptime(report_time, '%d/%m/%Y %H:%M:%S')) AS BIGINT) AS ts
  FROM ais_reports
  WHERE regexp_full_match(report_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT to_timestamp(ts - ts % 3600) AS hour_start,
       CAST(count(DISTINCT mmsi) AS BIGINT) AS n_vessels,
       CAST(count(*) AS BIGINT) AS n_reports
FROM valid WHERE ts IS NOT NULL
GROUP BY 1
