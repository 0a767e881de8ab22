-- The non-empty data lines of the usable five-minute and daily files, judged and split into fields.
WITH files AS (
  SELECT 'slot' AS kind, file_path, body, split_part(file_path, '/', 2) AS district,
         list_filter(
           list_transform(string_split(file_path, '/')[3:-2], lambda folder:
             CASE WHEN regexp_full_match(folder, '\d{8}') THEN try_strptime(folder, '%Y%m%d') END),
           lambda day: day IS NOT NULL)[1]::DATE AS archive_date
  FROM unpacked_files WHERE file_path LIKE '%.csv'
  UNION ALL
  SELECT 'day', file_path, body, NULL,
         try_strptime(regexp_extract(file_path, '(^|/)(\d{8})\.csv$', 2), '%Y%m%d')::DATE
  FROM daily_files
), split AS (
  SELECT * EXCLUDE (body),
         regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
  FROM files WHERE archive_date IS NOT NULL
), lines AS (
  SELECT * EXCLUDE (lines),
         unnest(CASE WHEN kind = 'slot' THEN lines
                     ELSE list_transform(lines[2:], lambda l: regexp_replace(l, '^[^,]*,', ''))
                END) AS line
  FROM split
), fields AS (
  SELECT *, list_transform(string_split(line, ','), lambda text: nullif(text, '')) AS f FROM lines
)
SELECT * EXCLUDE (f), f[1] AS time_text, f[2] AS start_station, f[3] AS end_station,
       try_cast(f[4] AS INT) AS vehicle_type, try_cast(f[5] AS DOUBLE) AS speed,
       try_cast(f[6] AS BIGINT) AS volume,
       CASE WHEN line <> '' THEN
         len(f) = 6
         AND (f[4] IS NULL OR regexp_full_match(f[4], '-?\d+') AND vehicle_type IS NOT NULL)
         AND (f[5] IS NULL OR regexp_full_match(f[5], '-?\d+(\.\d+)?') AND isfinite(speed) IS TRUE)
         AND (f[6] IS NULL OR regexp_full_match(f[6], '-?\d+') AND volume IS NOT NULL)
       END AS good
FROM fields
