-- uses: clean_readings
WITH counted AS (
  SELECT * FROM clean_readings WHERE volume > 0
), hours AS (
  SELECT segment, vehicle_type, avg(speed) AS plain, sum(speed * volume) / sum(volume) AS weighted
  FROM counted GROUP BY segment, vehicle_type, date_trunc('hour', reading_time)
)
SELECT *
FROM (
  SELECT segment, vehicle_type, avg(speed) AS plain_speed,
         sum(speed * volume) / sum(volume) AS weighted_speed
  FROM counted GROUP BY ALL
) JOIN (
  SELECT segment, vehicle_type, count(*) AS hours,
         count(*) FILTER ((plain < 50) <> (weighted < 50) OR (plain > 80) <> (weighted > 80))
           AS hours_reclassed
  FROM hours GROUP BY ALL
) USING (segment, vehicle_type)
