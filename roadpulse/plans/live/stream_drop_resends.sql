-- uses: clean_readings
SELECT DISTINCT reading_time, segment, vehicle_type, speed, volume FROM clean_readings
