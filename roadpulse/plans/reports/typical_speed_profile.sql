-- uses: hourly_features
SELECT segment, holiday_code, hour, count(*) AS days, avg(speed) AS mean_speed,
       list(speed ORDER BY speed)[(15 * count(*) + 99) // 100] AS p15_speed,
       list(speed ORDER BY speed)[(count(*) + 1) // 2] AS median_speed,
       list(speed ORDER BY speed)[(85 * count(*) + 99) // 100] AS p85_speed,
       avg((speed < 50)::INT) AS congested_share, avg(volume) AS mean_volume
FROM hourly_features
WHERE vehicle_type = 31
GROUP BY segment, holiday_code, hour
