-- uses: clean_readings
WITH observed AS (
  SELECT segment, date_trunc('hour', reading_time) AS hour_start, avg(speed) AS speed
  FROM clean_readings WHERE vehicle_type = 31 GROUP BY ALL
), gaps AS (
  SELECT *, lead(speed) OVER w AS next_speed,
         date_diff('hour', hour_start, lead(hour_start) OVER w) AS apart
  FROM observed WINDOW w AS (PARTITION BY segment ORDER BY hour_start)
)
SELECT *, false AS filled FROM observed
UNION ALL
SELECT segment, hour_start + to_hours(step),
       (speed * (apart - step) + next_speed * step) / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM gaps WHERE apart BETWEEN 2 AND 4)
