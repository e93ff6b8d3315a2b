-- Reports whose latitude and longitude are in range (bounds included, NULL and NaN fail).
SELECT report_time, mobile_type, mmsi, latitude, longitude
FROM ais_reports
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND NOT isnan(latitude) AND NOT isnan(longitude)
