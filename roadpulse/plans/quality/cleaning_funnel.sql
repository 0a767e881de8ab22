-- uses: tested_readings
WITH stages AS (
  SELECT source_table, unnest([0, 1, 2, 3, 4, 5]) AS stage
  FROM (VALUES ('readings'), ('holiday_readings'), ('pre_holiday_readings')) AS t(source_table)
), outcomes AS (
  SELECT source_table, coalesce(failed_test, 6) AS test, count(*) AS n, sum(volume) AS volume
  FROM tested_readings GROUP BY ALL
)
SELECT source_table, stage, coalesce(sum(n) FILTER (test > stage), 0)::BIGINT AS rows_left,
       coalesce(sum(n) FILTER (test = stage), 0)::BIGINT AS rows_dropped,
       coalesce(sum(volume) FILTER (test > stage), 0)::BIGINT AS volume_left
FROM stages LEFT JOIN outcomes USING (source_table)
GROUP BY source_table, stage
