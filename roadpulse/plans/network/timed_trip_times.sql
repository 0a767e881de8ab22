-- uses: measured_readings
WITH RECURSIVE cars AS (
  SELECT * FROM measured_readings WHERE vehicle_type = 31
), onward AS (
  SELECT first(segment ORDER BY n DESC, segment) AS segment
  FROM (SELECT start_station, segment, count(*) AS n FROM cars GROUP BY ALL)
  GROUP BY start_station
), legs AS (
  SELECT start_station, end_station, length_km, date_trunc('hour', reading_time) AS hour_start,
         avg(speed) AS speed
  FROM cars JOIN onward USING (segment) GROUP BY ALL
), trips AS (
  SELECT start_station AS origin, hour_start AS departure, start_station AS destination,
         0 AS segments, 0::DOUBLE AS km, 0::DOUBLE AS minutes, [start_station] AS visited
  FROM legs
  UNION ALL
  SELECT origin, departure, end_station, segments + 1, km + length_km,
         minutes + 60 * length_km / speed, list_append(visited, end_station)
  FROM trips JOIN legs
    ON start_station = destination
   AND epoch(hour_start) = epoch(departure) + 3600 * floor(minutes / 60)
  WHERE NOT list_contains(visited, end_station)
)
SELECT * EXCLUDE (visited)
FROM trips
QUALIFY segments = max(segments) OVER (PARTITION BY origin, departure)
