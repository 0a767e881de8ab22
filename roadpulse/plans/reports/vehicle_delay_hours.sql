-- uses: measured_readings
SELECT left(segment, 2) AS road, direction, reading_time::DATE AS obs_date,
       sum(volume * length_km) AS vehicle_km, sum(volume * length_km / speed) AS vehicle_hours,
       coalesce(sum(volume * length_km * (1 / speed - 1 / 80)) FILTER (speed < 80), 0)
         AS delay_hours
FROM measured_readings
WHERE volume > 0
GROUP BY ALL
