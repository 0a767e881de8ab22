-- uses: clean_readings
SELECT segment, (row_number() OVER (ORDER BY first_month, segment) - 1)::INT AS segment_code,
       first_month
FROM (
  SELECT segment, date_trunc('month', min(received_at))::DATE AS first_month
  FROM clean_readings GROUP BY segment
)
