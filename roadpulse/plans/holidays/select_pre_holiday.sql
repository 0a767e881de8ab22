-- uses: tested_readings, named_holidays
WITH starts AS (
  SELECT DISTINCT date_start::VARCHAR AS day, holiday_name
  FROM holiday_calendar JOIN named_holidays USING (holiday_name)
  WHERE holiday_order = 1
)
SELECT time_text, start_station, end_station, vehicle_type, speed, volume,
       reading_time::DATE AS obs_date, year(reading_time)::INT AS year, holiday_name,
       -1 AS holiday_order
FROM tested_readings JOIN starts ON day = strftime(reading_time::DATE + 1, '%Y%m%d')
WHERE source_table = 'readings'
