SELECT start_station, end_station, count(*) AS row_estimate,
       (SELECT count(*) FROM readings) AS total_rows
FROM readings
WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station, end_station
HAVING 100 * count(*) > (SELECT count(*) FROM readings)
