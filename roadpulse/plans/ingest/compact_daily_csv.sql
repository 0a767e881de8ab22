-- uses: csv_lines
SELECT district, archive_date, count(DISTINCT file_path) AS files,
       count(*) FILTER (good) AS readings,
       coalesce(sum(volume) FILTER (good), 0)::BIGINT AS volume,
       count(*) FILTER (NOT good) AS bad_lines
FROM csv_lines
WHERE kind = 'slot'
GROUP BY ALL
