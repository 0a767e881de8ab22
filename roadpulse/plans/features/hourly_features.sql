-- uses: hourly_rollup
WITH listed AS (
  SELECT date_start::VARCHAR AS day, max(holiday_code) AS code FROM day_calendar GROUP BY ALL
)
SELECT h.*, dayofweek(obs_date)::INT AS wday, year(obs_date)::INT AS year,
       month(obs_date)::INT AS month,
       (dense_rank() OVER (ORDER BY segment) - 1)::INT AS segment_code,
       coalesce(code, CASE WHEN dayofweek(obs_date) IN (0, 6) THEN 1 ELSE 0 END) AS holiday_code
FROM hourly_rollup h LEFT JOIN listed ON day = strftime(obs_date, '%Y%m%d')
