-- uses: road_features
SELECT obs_date, hour, segment, direction, month, wday, holiday_code, segment_code, climb, high,
       volume, speed, speed_class
FROM road_features
WHERE vehicle_type = 31 AND holiday_code <> 2 AND segment <> '05F0438N-05FR143N'
