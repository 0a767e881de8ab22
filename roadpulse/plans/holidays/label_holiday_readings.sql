-- uses: holiday_rows
SELECT time_text, start_station, end_station, vehicle_type, speed, volume, abnormal, obs_date,
       year(obs_date)::INT AS year, holiday_name, holiday_order
FROM holiday_rows
