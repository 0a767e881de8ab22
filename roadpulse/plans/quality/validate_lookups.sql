WITH entries AS (
  SELECT 'day_calendar' AS lookup_table, date_start::VARCHAR AS lookup_key,
         NULL::VARCHAR AS name, holiday_code AS number
  FROM day_calendar
  UNION ALL
  SELECT 'holiday_calendar', date_start::VARCHAR, holiday_name, holiday_order FROM holiday_calendar
  UNION ALL
  SELECT 'climb_segments', segment, NULL, climb FROM climb_segments
), keys AS (
  SELECT lookup_table, lookup_key, count(*) AS variants, sum(n)::BIGINT AS entries,
         CASE WHEN lookup_table = 'climb_segments'
              THEN length(lookup_key) = 17 AND lookup_key[9] = '-'
              ELSE length(lookup_key) = 8 AND try_strptime(lookup_key, '%Y%m%d') IS NOT NULL
         END AS valid
  FROM (SELECT *, count(*) AS n FROM entries GROUP BY ALL)
  GROUP BY lookup_table, lookup_key
)
SELECT lookup_table, lookup_key,
       CASE WHEN valid IS NOT TRUE THEN 'bad_key'
            WHEN variants > 1 THEN 'several_values'
            ELSE 'repeated' END AS problem,
       entries
FROM keys
WHERE valid IS NOT TRUE OR entries > 1
