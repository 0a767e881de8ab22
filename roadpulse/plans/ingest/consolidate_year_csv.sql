-- uses: csv_lines
SELECT time_text, start_station, end_station, vehicle_type, speed, volume
FROM csv_lines
WHERE kind = 'day' AND year(archive_date) = 2020 AND good
