-- The good lines of the CSV files, with their time where it is valid.
-- uses: csv_lines
SELECT *,
       CASE WHEN regexp_full_match(time_text,
                   '\d{4}[/-]\d\d?[/-]\d\d? ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                 AND time_text NOT LIKE '0000%'
            THEN try_cast(replace(time_text, '/', '-') AS TIMESTAMP) END AS reading_time
FROM csv_lines
WHERE good
