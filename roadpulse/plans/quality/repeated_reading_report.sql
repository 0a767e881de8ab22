-- uses: clean_readings
SELECT segment, sum(n)::BIGINT AS delivered_rows, count(*) AS readings,
       count(*) FILTER (n > 1) AS repeated, count(*) FILTER (variants > 1) AS conflicting,
       sum(excess)::BIGINT AS excess_volume
FROM (
  SELECT segment, count(*) AS n, count(DISTINCT (speed, volume)) AS variants,
         sum(coalesce(volume, 0)) - max(coalesce(volume, 0)) AS excess
  FROM clean_readings
  GROUP BY segment, reading_time, vehicle_type
)
GROUP BY segment
