-- uses: measured_readings
SELECT segment, hour, length_km, count(*) AS readings,
       list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS median_minutes,
       list(minutes ORDER BY minutes)[(95 * count(*) + 99) // 100] AS p95_minutes,
       p95_minutes / median_minutes AS planning_ratio
FROM (
  SELECT segment, hour(reading_time)::INT AS hour, length_km, 60 * length_km / speed AS minutes
  FROM measured_readings WHERE vehicle_type = 31
)
GROUP BY segment, hour, length_km
