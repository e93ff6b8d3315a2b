-- Each report's time text and its UTC epoch second; NULL unless exactly dd/MM/yyyy HH:mm:ss.
SELECT report_time,
       CASE WHEN regexp_full_match(report_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(epoch(try_strptime(report_time, '%d/%m/%Y %H:%M:%S')) AS BIGINT) END AS ts
FROM ais_reports
