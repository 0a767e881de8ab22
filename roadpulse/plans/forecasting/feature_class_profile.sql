-- uses: training_set
SELECT feature, feature_value, count(*) FILTER (speed_class = 0) AS class_0,
       count(*) FILTER (speed_class = 1) AS class_1, count(*) FILTER (speed_class = 2) AS class_2,
       avg(speed) AS mean_speed
FROM training_set
UNPIVOT (feature_value FOR feature
         IN (direction, hour, month, wday, holiday_code, segment_code, climb, high))
GROUP BY ALL
