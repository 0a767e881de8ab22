-- The clean car readings that landed within an hour of their own time.
-- uses: clean_readings
SELECT *
FROM clean_readings
WHERE vehicle_type = 31
  AND received_at BETWEEN reading_time - INTERVAL 60 MINUTE AND reading_time + INTERVAL 60 MINUTE
