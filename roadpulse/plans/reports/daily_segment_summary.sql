-- uses: hourly_features
SELECT segment, obs_date, count(*)::INT AS hours, sum(vehicles)::BIGINT AS volume,
       first(hour ORDER BY vehicles DESC, hour) AS peak_hour, max(vehicles)::BIGINT AS peak_volume,
       first(hour ORDER BY car_speed, hour) FILTER (car_speed IS NOT NULL) AS slowest_hour,
       min(car_speed) AS slowest_speed
FROM (
  SELECT segment, obs_date, hour, sum(coalesce(volume, 0)) AS vehicles,
         max(speed) FILTER (vehicle_type = 31) AS car_speed
  FROM hourly_features GROUP BY ALL
)
GROUP BY ALL
