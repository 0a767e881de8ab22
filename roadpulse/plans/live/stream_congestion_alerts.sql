-- uses: timely_cars
WITH slow AS (
  SELECT segment, reading_time, count(*) AS n, min(speed) AS speed
  FROM timely_cars WHERE speed < 50 GROUP BY ALL
), breaks AS (
  SELECT *, reading_time > lag(reading_time) OVER (PARTITION BY segment ORDER BY reading_time)
                           + INTERVAL 10 MINUTE AS after_break
  FROM slow
), numbered AS (
  SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY segment ORDER BY reading_time) AS jam
  FROM breaks
)
SELECT segment, min(reading_time) AS first_time, max(reading_time) AS last_time,
       sum(n)::BIGINT AS readings, min(speed) AS min_speed
FROM numbered
GROUP BY segment, jam
HAVING last_time >= first_time + INTERVAL 10 MINUTE
