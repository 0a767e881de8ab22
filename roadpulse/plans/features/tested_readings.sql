-- The rows of all three reading tables, with their time, current stations and first failed test.
WITH delivered AS NOT MATERIALIZED (
  SELECT 'readings' AS source_table, * FROM readings
  UNION ALL BY NAME SELECT 'holiday_readings' AS source_table, * FROM holiday_readings
  UNION ALL BY NAME SELECT 'pre_holiday_readings' AS source_table, * FROM pre_holiday_readings
), named AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(time_text,
                     '\d{4}[/-]\d\d?[/-]\d\d? ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                   AND time_text NOT LIKE '0000%'
              THEN try_cast(replace(time_text, '/', '-') AS TIMESTAMP) END AS reading_time,
         coalesce(a.new_id, r.start_station) AS current_start,
         coalesce(b.new_id, r.end_station) AS current_end
  FROM delivered r
  LEFT JOIN station_aliases a ON a.old_id = r.start_station
  LEFT JOIN station_aliases b ON b.old_id = r.end_station
)
SELECT *,
       current_start || '-' || current_end AS segment,
       CASE WHEN current_start LIKE '%S' THEN 0 ELSE 1 END AS direction,
       CASE WHEN reading_time IS NULL THEN 1
            WHEN (length(current_start) = 8 AND length(current_end) = 8) IS NOT TRUE THEN 2
            WHEN left(current_start, 2) <> left(current_end, 2)
                 OR right(current_start, 1) <> right(current_end, 1) THEN 3
            WHEN (isfinite(speed) AND speed <> 0) IS NOT TRUE THEN 4
            WHEN vehicle_type IS NULL THEN 5 END AS failed_test
FROM named
