-- uses: car_slots
SELECT segment, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slots,
       min(speed) AS min_speed, coalesce(sum(volume), 0)::BIGINT AS volume
FROM (
  SELECT *, slot - to_minutes(5 * row_number() OVER (PARTITION BY segment ORDER BY slot)) AS run
  FROM car_slots WHERE speed < 50
)
GROUP BY segment, run
