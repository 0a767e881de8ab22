-- uses: holiday_features
WITH cells AS (
  SELECT holiday_name, year + (holiday_name = 'New Year' AND month = 12)::INT AS holiday_year,
         holiday_order, segment, hour, sum(coalesce(volume, 0)) AS volume, avg(speed) AS speed
  FROM holiday_features WHERE vehicle_type = 31 AND holiday_order > 0 GROUP BY ALL
)
SELECT holiday_name, c.holiday_year, count(*) AS cells, sum(c.volume)::BIGINT AS volume,
       sum(p.volume)::BIGINT AS prior_volume, avg(c.speed) AS speed, avg(p.speed) AS prior_speed,
       sum(c.volume) / nullif(sum(p.volume), 0) AS volume_ratio
FROM cells c JOIN cells p USING (holiday_name, holiday_order, segment, hour)
WHERE p.holiday_year = c.holiday_year - 1
GROUP BY ALL
