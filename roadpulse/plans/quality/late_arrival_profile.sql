-- uses: clean_readings
SELECT obs_date, count(*) AS readings, count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM (
  SELECT reading_time::DATE AS obs_date,
         floor((epoch_us(received_at) - epoch_us(reading_time)) / 1e6)::BIGINT AS delay
  FROM clean_readings
)
GROUP BY obs_date
