-- uses: tested_readings
SELECT *
FROM (
  SELECT reading_time, segment, vehicle_type,
         CASE WHEN isfinite(speed) THEN speed ELSE 0 END AS speed, volume, received_at
  FROM tested_readings
  WHERE source_table = 'readings' AND coalesce(failed_test, 4) = 4 AND vehicle_type IS NOT NULL
)
QUALIFY speed <> 0 AND row_number() OVER (
  PARTITION BY reading_time, segment, vehicle_type
  ORDER BY received_at DESC, speed DESC, volume DESC NULLS LAST) = 1
