-- uses: holiday_features, hourly_features
WITH holiday AS (
  SELECT holiday_name, segment, hour, count(*) AS days, avg(speed) AS speed, avg(volume) AS volume
  FROM holiday_features WHERE vehicle_type = 31 AND holiday_order > 0 GROUP BY ALL
), workday AS (
  SELECT segment, hour, count(*) AS days, avg(speed) AS speed, avg(volume) AS volume
  FROM hourly_features WHERE vehicle_type = 31 AND holiday_code = 0 GROUP BY ALL
)
SELECT holiday_name, segment, hour, h.days AS holiday_days, coalesce(w.days, 0) AS workdays,
       h.speed AS holiday_speed, w.speed AS workday_speed,
       h.volume AS holiday_volume, w.volume AS workday_volume
FROM holiday h LEFT JOIN workday w USING (segment, hour)
