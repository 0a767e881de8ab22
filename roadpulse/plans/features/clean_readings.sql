-- uses: tested_readings
SELECT reading_time, current_start AS start_station, current_end AS end_station, segment, direction,
       vehicle_type, speed, volume, received_at
FROM tested_readings
WHERE source_table = 'readings' AND failed_test IS NULL
