-- uses: upsert_corrected_readings
WITH slots AS (
  SELECT segment, 12 * sum(volume) AS flow, sum(12 * volume / speed) AS density
  FROM upsert_corrected_readings
  WHERE speed > 0 AND volume > 0
  GROUP BY segment, time_bucket(INTERVAL 5 MINUTES, reading_time)
), lines AS (
  SELECT segment, count(*) AS slots, max(flow)::BIGINT AS peak_flow,
         regr_slope(flow / density, density) AS slope,
         CASE WHEN max(density) - min(density) > 1 AND slope < -0.001
              THEN regr_intercept(flow / density, density) END AS free_speed
  FROM slots
  GROUP BY segment
)
SELECT segment, slots, peak_flow, free_speed, free_speed ^ 2 / (-4 * slope) AS capacity FROM lines
