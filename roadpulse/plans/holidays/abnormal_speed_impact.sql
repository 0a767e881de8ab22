-- uses: holiday_features_abnormal
SELECT holiday_name, segment, count(*) AS paired_hours, avg(a.speed) AS abnormal_speed,
       avg(n.speed) AS normal_speed,
       count(*) FILTER (a.speed < 50 AND n.speed >= 50) AS newly_congested
FROM holiday_features_abnormal a
JOIN holiday_features_abnormal n
  USING (holiday_name, holiday_order, obs_date, hour, segment, vehicle_type)
WHERE vehicle_type = 31 AND a.abnormal = 1 AND n.abnormal = 0
GROUP BY ALL
