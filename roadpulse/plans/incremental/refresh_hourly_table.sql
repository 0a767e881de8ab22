-- uses: clean_readings
SELECT reading_time::DATE AS obs_date, hour(reading_time)::INT AS hour, segment, vehicle_type,
       count(*) AS readings, sum(volume)::BIGINT AS volume, avg(speed) AS speed,
       max(received_at) AS last_received_at
FROM clean_readings
GROUP BY ALL
