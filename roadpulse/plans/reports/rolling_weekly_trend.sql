-- uses: clean_readings
WITH days AS (
  SELECT segment, reading_time::DATE AS obs_date, count(*) AS n, sum(speed) AS speeds,
         sum(volume) AS volume
  FROM clean_readings WHERE vehicle_type = 31 GROUP BY ALL
), fortnights AS (
  SELECT d.segment, d.obs_date, p.n, p.speeds, p.volume, d.obs_date - p.obs_date < 7 AS this_week
  FROM days d JOIN days p ON p.segment = d.segment AND d.obs_date - p.obs_date BETWEEN 0 AND 13
)
SELECT segment, obs_date, (count(*) FILTER (this_week))::INT AS week_days,
       coalesce(sum(volume) FILTER (this_week), 0)::BIGINT AS week_volume,
       sum(speeds) FILTER (this_week) / sum(n) FILTER (this_week) AS week_speed,
       sum(speeds) FILTER (NOT this_week) / sum(n) FILTER (NOT this_week) AS prior_week_speed
FROM fortnights
GROUP BY ALL
