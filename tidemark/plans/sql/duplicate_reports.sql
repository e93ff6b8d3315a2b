-- Groups of reports identical in all 13 columns that occur at least twice.
SELECT report_time, mobile_type, mmsi, latitude, longitude, nav_status, sog, cog, heading,
       ship_name, ship_type, destination, source_file, CAST(count(*) AS BIGINT) AS copies
FROM ais_reports
GROUP BY ALL
HAVING count(*) >= 2
