-- uses: timed_lines
SELECT date_trunc('hour', reading_time) AS hour_start, a || '-' || b AS segment, vehicle_type,
       count(*) AS readings, sum(volume)::BIGINT AS volume, avg(speed) AS speed
FROM (
  SELECT l.*, coalesce(s.new_id, start_station) AS a, coalesce(e.new_id, end_station) AS b
  FROM timed_lines l
  LEFT JOIN station_aliases s ON s.old_id = start_station
  LEFT JOIN station_aliases e ON e.old_id = end_station
)
WHERE kind = 'slot' AND reading_time IS NOT NULL AND length(a) = 8 AND length(b) = 8
  AND left(a, 2) = left(b, 2) AND right(a, 1) = right(b, 1)
  AND speed <> 0 AND vehicle_type IS NOT NULL
GROUP BY ALL
