-- uses: clean_readings
SELECT segment, date_trunc('month', reading_time)::DATE AS month_start,
       coalesce(sum(volume) FILTER (vehicle_type = 31), 0)::BIGINT AS volume_31,
       coalesce(sum(volume) FILTER (vehicle_type = 32), 0)::BIGINT AS volume_32,
       coalesce(sum(volume) FILTER (vehicle_type = 41), 0)::BIGINT AS volume_41,
       coalesce(sum(volume) FILTER (vehicle_type = 42), 0)::BIGINT AS volume_42,
       coalesce(sum(volume) FILTER (vehicle_type = 5), 0)::BIGINT AS volume_5,
       coalesce(sum(volume) FILTER (vehicle_type NOT IN (31, 32, 41, 42, 5)), 0)::BIGINT
         AS volume_other,
       volume_31 / nullif(sum(volume), 0) AS car_share
FROM clean_readings
GROUP BY segment, month_start
