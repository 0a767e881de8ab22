-- uses: clean_readings
SELECT segment, reading_time, speed, (speed >= 50)::INT + (speed > 80)::INT AS speed_class,
       max(reading_time) FILTER (speed < 50) OVER (PARTITION BY segment) AS last_congested_at
FROM clean_readings
WHERE vehicle_type = 31
QUALIFY row_number() OVER (
  PARTITION BY segment ORDER BY reading_time DESC, received_at DESC, speed DESC) = 1
