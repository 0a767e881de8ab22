-- uses: stream_slot_files
WITH listed AS (
  SELECT date_start::VARCHAR AS day, max(holiday_code) AS code FROM day_calendar GROUP BY ALL
)
SELECT hour_start::DATE AS obs_date, hour(hour_start)::INT AS hour, segment,
       (segment[8] <> 'S')::INT AS direction, vehicle_type, readings, volume, speed,
       dayofweek(hour_start)::INT AS wday, year(hour_start)::INT AS year,
       month(hour_start)::INT AS month,
       (dense_rank() OVER (ORDER BY segment) - 1)::INT AS segment_code,
       coalesce(code, (dayofweek(hour_start) IN (0, 6))::INT) AS holiday_code
FROM stream_slot_files LEFT JOIN listed ON day = strftime(hour_start, '%Y%m%d')
