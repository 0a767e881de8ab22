-- uses: hourly_features
SELECT DISTINCT segment, segment_code FROM hourly_features
