-- The quarantine: reports failing the time parse or the range check, with the reasons.
WITH checked AS (
  SELECT report_time, mmsi, latitude, longitude, source_file,
         NOT coalesce(regexp_full_match(report_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                      AND try_strptime(report_time, '%d/%m/%Y %H:%M:%S') IS NOT NULL, false) AS bad_time,
         NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                      AND NOT isnan(latitude) AND NOT isnan(longitude), false) AS bad_position
  FROM ais_reports)
SELECT * FROM checked WHERE bad_time OR bad_position
