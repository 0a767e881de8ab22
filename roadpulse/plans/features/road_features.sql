-- The hourly features with each segment's road attributes and each row's speed class.
-- uses: hourly_features
SELECT f.*,
       coalesce((SELECT max(climb) FROM climb_segments c WHERE c.segment = f.segment), 0) AS climb,
       (segment[3] = 'H' OR segment[12] = 'H')::INT AS high,
       (speed >= 50)::INT + (speed > 80)::INT AS speed_class
FROM hourly_features f
