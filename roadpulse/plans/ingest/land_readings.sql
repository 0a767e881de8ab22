-- uses: timed_lines
SELECT year(reading_time)::INT AS year, month(reading_time)::INT AS month, count(*) AS readings,
       coalesce(sum(volume), 0)::BIGINT AS volume,
       min(reading_time) AS first_time, max(reading_time) AS last_time
FROM timed_lines
WHERE kind = 'day' AND year(archive_date) = 2020
GROUP BY ALL
