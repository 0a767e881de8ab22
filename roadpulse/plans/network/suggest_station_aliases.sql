-- uses: clean_readings
WITH ends AS (
  SELECT end_station AS station, start_station AS neighbour, true AS arrives, reading_time
  FROM clean_readings
  UNION ALL
  SELECT start_station, end_station, false, reading_time FROM clean_readings
), lifetimes AS (
  SELECT station, min(reading_time) AS first_seen, max(reading_time) AS last_seen
  FROM ends GROUP BY ALL
), successions AS (
  SELECT station AS old_id, lead(station) OVER w AS new_id, last_seen AS old_last_seen,
         lead(first_seen) OVER w AS new_first_seen
  FROM (SELECT DISTINCT station, neighbour, arrives FROM ends) JOIN lifetimes USING (station)
  WINDOW w AS (PARTITION BY neighbour, arrives, station[3] ORDER BY first_seen, station)
)
SELECT *, count(*) AS shared_neighbours
FROM successions
WHERE new_first_seen > old_last_seen AND regexp_full_match(old_id[4:7] || new_id[4:7], '\d{8}')
  AND abs(try_cast(old_id[4:7] AS INT) - try_cast(new_id[4:7] AS INT)) <= 10
GROUP BY ALL
