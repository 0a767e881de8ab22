-- uses: holiday_rows
SELECT holiday_name, holiday_order, obs_date, hour(reading_time)::INT AS hour, segment, direction,
       vehicle_type, sum(volume)::BIGINT AS volume, avg(speed) AS speed,
       dayofweek(obs_date)::INT AS wday, year(obs_date)::INT AS year, month(obs_date)::INT AS month
FROM holiday_rows
WHERE failed_test IS NULL AND holiday_order IS NOT NULL
GROUP BY ALL
