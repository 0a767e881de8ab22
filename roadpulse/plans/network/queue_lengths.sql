-- uses: car_slots
WITH RECURSIVE cells AS (
  SELECT *, count(*) OVER (PARTITION BY slot) AS in_slot FROM car_slots WHERE speed < 50
), feeds AS (
  SELECT slot, a.segment AS feeder, a.speed, b.segment AS fed
  FROM cells a JOIN cells b USING (slot)
  WHERE a.end_station = b.start_station AND a.segment <> b.segment
), queued AS (
  SELECT c.slot, segment AS head_segment, segment, c.speed, 0 AS steps, in_slot
  FROM cells c ANTI JOIN feeds f ON f.slot = c.slot AND feeder = segment
  UNION
  SELECT q.slot, head_segment, feeder, f.speed, steps + 1, in_slot
  FROM queued q JOIN feeds f ON f.slot = q.slot AND fed = segment
  WHERE steps < in_slot
)
SELECT slot, head_segment, count(*) AS segments, max(steps) AS depth, min(speed) AS min_speed
FROM (SELECT slot, head_segment, segment, speed, min(steps) AS steps FROM queued GROUP BY ALL)
GROUP BY ALL
