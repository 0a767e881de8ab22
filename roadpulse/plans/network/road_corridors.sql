-- uses: clean_readings
WITH RECURSIVE segments AS (
  SELECT DISTINCT start_station AS a, end_station AS b FROM clean_readings
), links AS (
  SELECT * FROM (SELECT a, b FROM segments UNION SELECT b, a FROM segments)
), reach AS (
  SELECT a AS station, a AS other FROM links
  UNION
  SELECT station, b FROM reach JOIN links ON a = other
), members AS (
  SELECT station, min(other) AS corridor, count(DISTINCT other) AS stations FROM reach GROUP BY ALL
)
SELECT *
FROM members JOIN (
  SELECT corridor, count(*) AS segments FROM members JOIN segments ON a = station GROUP BY ALL
) USING (corridor)
