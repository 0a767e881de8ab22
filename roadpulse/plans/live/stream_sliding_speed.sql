-- uses: timely_cars
SELECT segment, time_bucket(INTERVAL 5 MINUTE, reading_time) - to_minutes(back) AS window_start,
       count(*) AS readings, coalesce(sum(volume), 0)::BIGINT AS volume, avg(speed) AS speed
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM timely_cars)
GROUP BY ALL
