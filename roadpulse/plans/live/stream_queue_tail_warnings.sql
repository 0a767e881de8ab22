-- uses: timely_cars
SELECT f.reading_time, f.segment AS fast_segment, s.segment AS slow_segment,
       max(f.speed) AS fast_speed, min(s.speed) AS slow_speed
FROM timely_cars f
JOIN timely_cars s ON s.reading_time = f.reading_time AND s.start_station = f.end_station
WHERE f.speed > 80 AND s.speed < 50 AND f.segment <> s.segment
GROUP BY ALL
