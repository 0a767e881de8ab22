-- uses: hourly_features
SELECT (3 - grouping(road) - grouping(direction) - grouping(month_start))::INT AS detail_level,
       road, direction, month_start, count(DISTINCT segment) AS segments, count(*) AS hourly_rows,
       coalesce(sum(volume), 0)::BIGINT AS volume, avg(speed) AS mean_speed,
       avg((speed < 50)::INT) AS congested_share
FROM (
  SELECT *, left(segment, 2) AS road, date_trunc('month', obs_date)::DATE AS month_start
  FROM hourly_features
)
GROUP BY ROLLUP (road, direction, month_start)
HAVING count(*) > 0
