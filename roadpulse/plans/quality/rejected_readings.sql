-- uses: tested_readings
SELECT time_text, start_station, end_station, vehicle_type, speed, volume, received_at, failed_test,
       ['time', 'station_ids', 'same_carriageway', 'speed', 'vehicle_type'][failed_test] AS problem
FROM tested_readings
WHERE source_table = 'readings' AND failed_test IS NOT NULL
