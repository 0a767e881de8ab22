-- uses: road_features
SELECT f.climb, f.high, f.vehicle_type, count(*) AS hours, count(DISTINCT segment) AS segments,
       avg(f.speed) AS mean_speed, avg(car.speed) AS mean_car_speed
FROM road_features f JOIN road_features car USING (obs_date, hour, segment)
WHERE car.vehicle_type = 31
GROUP BY ALL
