-- The tested holiday and pre-holiday readings with their labels.
-- uses: tested_readings, named_holidays
WITH days AS (
  SELECT DISTINCT date_start::VARCHAR AS day, holiday_name, holiday_order
  FROM holiday_calendar JOIN named_holidays USING (holiday_name)
)
SELECT r.*, reading_time::DATE AS obs_date, holiday_name, holiday_order
FROM tested_readings r JOIN days ON day = strftime(reading_time, '%Y%m%d')
WHERE source_table = 'holiday_readings'
UNION ALL
SELECT r.*, reading_time::DATE, holiday_name, -1
FROM tested_readings r JOIN named_holidays USING (extract_name)
WHERE reading_time IS NOT NULL
