-- uses: clean_readings
WITH dictionary AS (
  SELECT segment, row_number() OVER (ORDER BY segment) - 1 AS code
  FROM (SELECT DISTINCT segment FROM clean_readings WHERE reading_time < DATE '2020-07-01')
)
SELECT reading_time::DATE AS obs_date, hour(reading_time)::INT AS hour, segment,
       count(*) AS readings, coalesce(code, -1)::INT AS segment_code
FROM clean_readings LEFT JOIN dictionary USING (segment)
WHERE reading_time >= DATE '2020-07-01'
GROUP BY ALL
