-- uses: holiday_rows
SELECT *, dayofweek(obs_date)::INT AS wday, year(obs_date)::INT AS year,
       month(obs_date)::INT AS month,
       (dense_rank() OVER (ORDER BY segment) - 1)::INT AS segment_code
FROM (
  SELECT holiday_name, holiday_order, obs_date, hour(reading_time)::INT AS hour, segment, direction,
         vehicle_type, abnormal, sum(volume)::BIGINT AS volume, avg(speed) AS speed
  FROM holiday_rows
  WHERE failed_test IS NULL AND holiday_order IS NOT NULL
  GROUP BY ALL
)
