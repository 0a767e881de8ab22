-- uses: hourly_features
SELECT (row_number() OVER (ORDER BY obs_date, segment_code, hour, vehicle_type))::INT
         AS row_position,
       *
FROM hourly_features
QUALIFY row_position <= 5
