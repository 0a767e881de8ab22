WITH RECURSIVE mentioned AS (
  SELECT station, count(*) AS mentions
  FROM (SELECT unnest([start_station, end_station]) AS station FROM readings)
  WHERE station IS NOT NULL GROUP BY ALL
), walk AS (
  SELECT station, station AS id, [station] AS seen FROM mentioned
  UNION ALL
  SELECT station, new_id, list_append(seen, new_id)
  FROM walk JOIN station_aliases ON old_id = id
  WHERE NOT list_contains(seen, new_id)
)
SELECT station, id AS current_id, (len(seen) - 1)::INT AS renames, mentions
FROM mentioned
LEFT JOIN (SELECT * FROM walk ANTI JOIN station_aliases ON old_id = id) USING (station)
