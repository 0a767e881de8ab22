-- The clean readings with a positive speed on segments of known, positive length.
-- uses: clean_readings
SELECT *,
       abs(try_cast(start_station[4:7] AS INT) - try_cast(end_station[4:7] AS INT)) / 10
         AS length_km
FROM clean_readings
WHERE speed > 0 AND regexp_full_match(start_station[4:7] || end_station[4:7], '\d{8}')
  AND start_station[4:7] <> end_station[4:7]
