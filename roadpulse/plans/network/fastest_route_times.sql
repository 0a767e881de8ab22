-- uses: travel_time_reliability
WITH RECURSIVE links AS (
  SELECT hour, left(segment, 8) AS origin, right(segment, 8) AS destination,
         median_minutes AS minutes
  FROM travel_time_reliability
), walks AS (
  SELECT *, 1 AS hops FROM links
  UNION ALL
  SELECT w.hour, w.origin, l.destination, min(w.minutes + l.minutes), w.hops + 1
  FROM walks w JOIN links l ON l.hour = w.hour AND l.origin = w.destination
  WHERE w.hops < (SELECT count(DISTINCT origin) FROM links)
  GROUP BY ALL
)
SELECT hour, origin, destination, min(minutes) AS minutes
FROM walks
WHERE origin <> destination
GROUP BY ALL
