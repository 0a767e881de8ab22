-- The areas follow from the mean ranks of the positives (the Mann-Whitney statistic).
-- uses: baseline_class_forecast
WITH ranked AS (
  SELECT k, speed_class = k AS positive,
         rank() OVER (PARTITION BY k ORDER BY score)
           + (count(*) OVER (PARTITION BY k, score) - 1) / 2 AS mean_rank
  FROM (
    SELECT speed_class, unnest([0, 1, 2]) AS k, unnest([score_0, score_1, score_2]) AS score
    FROM baseline_class_forecast
  )
), areas AS (
  SELECT k AS speed_class, count(*) FILTER (positive) AS positives,
         count(*) FILTER (NOT positive) AS negatives,
         (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
  FROM (SELECT unnest([0, 1, 2]) AS k) LEFT JOIN ranked USING (k)
  GROUP BY k
)
SELECT *, avg(auc) OVER () AS macro_auc,
       (SELECT avg((predicted_class = speed_class)::INT) FROM baseline_class_forecast) AS accuracy
FROM areas
