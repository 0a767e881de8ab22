-- The speeds and volume of cars per segment and five-minute slot.
-- uses: clean_readings
SELECT segment, start_station, end_station, time_bucket(INTERVAL 5 MINUTE, reading_time) AS slot,
       avg(speed) AS speed, min(speed) AS lowest, max(speed) AS highest, sum(volume) AS volume
FROM clean_readings
WHERE vehicle_type = 31
GROUP BY ALL
