-- uses: clean_readings, congestion_episodes
SELECT segment, upstream_segment, count(*) AS onsets, count(lag_minutes) AS spread_onsets,
       avg(lag_minutes) AS mean_lag_minutes
FROM (
  SELECT o.segment, u.segment AS upstream_segment, o.first_slot,
         min(date_diff('minute', o.first_slot, later.first_slot)) AS lag_minutes
  FROM congestion_episodes o
  JOIN (SELECT DISTINCT segment, end_station FROM clean_readings) u
    ON u.end_station = left(o.segment, 8) AND u.segment <> o.segment
  LEFT JOIN congestion_episodes later
    ON later.segment = u.segment AND later.first_slot > o.first_slot
   AND later.first_slot <= o.first_slot + INTERVAL 30 MINUTE
  GROUP BY ALL
)
GROUP BY ALL
