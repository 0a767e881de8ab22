-- uses: holiday_features
SELECT holiday_name, holiday_order, road, direction, count(*)::INT AS hours,
       first(hour ORDER BY free DESC, hour) AS best_hour, max(free) AS best_share,
       first(hour ORDER BY free, hour) AS worst_hour, min(free) AS worst_share
FROM (
  SELECT holiday_name, holiday_order, left(segment, 2) AS road, direction, hour,
         count(*) FILTER (speed > 80) / count(*) AS free
  FROM holiday_features WHERE vehicle_type = 31 GROUP BY ALL
)
GROUP BY ALL
