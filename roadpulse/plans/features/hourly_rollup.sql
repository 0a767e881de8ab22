-- uses: clean_readings
SELECT reading_time::DATE AS obs_date, hour(reading_time)::INT AS hour, segment, direction,
       vehicle_type, sum(volume)::BIGINT AS volume, avg(speed) AS speed
FROM clean_readings
GROUP BY ALL
