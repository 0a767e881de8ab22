-- uses: holiday_features
SELECT *, south_volume / nullif(south_volume + north_volume, 0) AS south_share,
       (sum(south_volume - north_volume)
          OVER (PARTITION BY holiday_name, road ORDER BY holiday_order))::BIGINT
         AS running_net_south
FROM (
  SELECT holiday_name, left(segment, 2) AS road, holiday_order,
         coalesce(sum(volume) FILTER (direction = 0), 0)::BIGINT AS south_volume,
         coalesce(sum(volume) FILTER (direction = 1), 0)::BIGINT AS north_volume
  FROM holiday_features GROUP BY ALL
)
