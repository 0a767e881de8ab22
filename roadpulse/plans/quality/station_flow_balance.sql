-- uses: clean_readings
WITH arriving AS (
  SELECT end_station AS station, reading_time::DATE AS obs_date,
         sum(coalesce(volume, 0))::BIGINT AS volume_in
  FROM clean_readings GROUP BY ALL
), leaving AS (
  SELECT start_station AS station, reading_time::DATE AS obs_date,
         sum(coalesce(volume, 0))::BIGINT AS volume_out
  FROM clean_readings GROUP BY ALL
)
SELECT station, obs_date, volume_in, volume_out, volume_out / nullif(volume_in, 0) AS out_in_ratio
FROM arriving FULL JOIN leaving USING (station, obs_date)
