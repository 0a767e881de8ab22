-- uses: hourly_features
SELECT * EXCLUDE (segment_code) FROM hourly_features
