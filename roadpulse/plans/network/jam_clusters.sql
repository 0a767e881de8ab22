-- uses: car_slots
WITH RECURSIVE cells AS (
  SELECT *, row_number() OVER (ORDER BY slot, segment) AS id FROM car_slots WHERE speed < 50
), touching AS (
  SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM (
    SELECT x.id AS a, y.id AS b
    FROM cells x JOIN cells y ON y.segment = x.segment AND y.slot = x.slot + INTERVAL 5 MINUTE
    UNION ALL
    SELECT x.id, y.id
    FROM cells x JOIN cells y ON y.slot = x.slot AND y.start_station = x.end_station
  )
), reach AS (
  SELECT id AS seed, id FROM cells ANTI JOIN touching ON a = id AND b < a
  UNION
  SELECT seed, b FROM reach JOIN touching ON a = id
)
SELECT min(slot) AS first_slot, first(segment ORDER BY id) AS first_segment, max(slot) AS last_slot,
       count(*) AS cells, count(DISTINCT segment) AS segments, min(speed) AS min_speed
FROM cells JOIN (SELECT id, min(seed) AS jam FROM reach GROUP BY id) USING (id)
GROUP BY jam
