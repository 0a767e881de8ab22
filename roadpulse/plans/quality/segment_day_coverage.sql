-- uses: clean_readings
WITH reported AS (
  SELECT segment, reading_time::DATE AS obs_date,
         count(DISTINCT time_bucket(INTERVAL 5 MINUTE, reading_time)) AS slots,
         count(DISTINCT hour(reading_time)) AS hours
  FROM clean_readings GROUP BY ALL
), days AS (
  SELECT segment,
         unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
  FROM reported GROUP BY segment
)
SELECT segment, obs_date, coalesce(r.slots, 0)::INT AS slots, coalesce(r.hours, 0)::INT AS hours,
       coalesce(r.slots, 0) / 288 AS coverage
FROM days LEFT JOIN reported r USING (segment, obs_date)
