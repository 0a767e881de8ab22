-- uses: hourly_features, typical_speed_profile
SELECT obs_date, hour, segment, holiday_code, speed, median_speed AS usual_speed, days
FROM hourly_features JOIN typical_speed_profile USING (segment, holiday_code, hour)
WHERE vehicle_type = 31 AND days >= 3 AND speed < 0.75 * median_speed
