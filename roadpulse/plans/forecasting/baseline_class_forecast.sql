-- uses: training_set
WITH history AS (
  SELECT segment, hour, holiday_code, count(*) AS n, count(*) FILTER (speed_class = 0) AS n0,
         count(*) FILTER (speed_class = 1) AS n1, count(*) FILTER (speed_class = 2) AS n2
  FROM training_set WHERE obs_date < DATE '2020-10-01' GROUP BY ALL
)
SELECT obs_date, hour, segment, speed_class, coalesce(n, 0) AS history_rows,
       (coalesce(n0, 0) + 1) / (history_rows + 3) AS score_0,
       (coalesce(n1, 0) + 1) / (history_rows + 3) AS score_1,
       (coalesce(n2, 0) + 1) / (history_rows + 3) AS score_2,
       CASE greatest(score_0, score_1, score_2) WHEN score_2 THEN 2 WHEN score_1 THEN 1 ELSE 0 END
         AS predicted_class
FROM training_set LEFT JOIN history USING (segment, hour, holiday_code)
WHERE obs_date >= DATE '2020-10-01'
