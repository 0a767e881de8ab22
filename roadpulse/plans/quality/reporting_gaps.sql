-- uses: clean_readings
SELECT segment, reading_time AS last_seen,
       lead(reading_time) OVER (PARTITION BY segment ORDER BY reading_time) AS next_seen,
       date_diff('second', last_seen, next_seen) // 60 AS gap_minutes
FROM (SELECT DISTINCT segment, reading_time FROM clean_readings)
QUALIFY next_seen > last_seen + INTERVAL 60 MINUTE
