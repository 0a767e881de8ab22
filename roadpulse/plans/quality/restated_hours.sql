-- uses: clean_readings
SELECT *, (published_speed >= 50)::INT + (published_speed > 80)::INT
          <> (final_speed >= 50)::INT + (final_speed > 80)::INT AS class_changed
FROM (
  SELECT hour_start, segment, vehicle_type, count(*) FILTER (late) AS late_readings,
         coalesce(sum(volume) FILTER (late), 0)::BIGINT AS late_volume,
         avg(speed) FILTER (NOT late) AS published_speed, avg(speed) AS final_speed
  FROM (
    SELECT *, date_trunc('hour', reading_time) AS hour_start,
           received_at > hour_start + INTERVAL 2 HOUR AS late
    FROM clean_readings
  )
  GROUP BY ALL
)
WHERE late_readings > 0
